"""Queries for label and feature drift across ten equal-frequency time bins, and between train and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import drift, sketches
from txnrisk.plans import reports
from txnrisk.queries import common
from txnrisk.runtime import create_scratch_dir
from txnrisk.schema import NUMERIC_FEATURES, MONITORED_FEATURES
from txnrisk.sources.tables import SourceTables


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all drift tables and return a drift summary per series."""
    return reports.write_drift_report(
        SourceTables(spark, data_dir).history(
            MONITORED_FEATURES.columns, "has_identity"
        ),
        create_scratch_dir(spark, "drift"),
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per time bin."""
    tables = SourceTables(spark, data_dir)
    return drift.target_drift(
        common.with_time_bins(tables, tables.history([], "has_identity"))
    )


def approx_target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per time bin, using approximate bin edges."""
    return sketches.approx_target_drift(
        common.transactions(SourceTables(spark, data_dir))
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and missing-value statistics of the monitored numeric features per time bin."""
    tables = SourceTables(spark, data_dir)
    features = MONITORED_FEATURES.numeric
    return drift.numeric_drift(
        common.with_time_bins(tables, tables.history(features)), features
    )


def density_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve for each monitored numeric feature per time bin."""
    tables = SourceTables(spark, data_dir)
    features = MONITORED_FEATURES.numeric
    return drift.compute_density_drift(
        common.with_time_bins(tables, tables.history(features)), features
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each monitored categorical feature's top categories per time bin."""
    tables = SourceTables(spark, data_dir)
    features = MONITORED_FEATURES.categorical
    return drift.category_drift(
        common.with_time_bins(tables, tables.history(features)), features
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift between train and test for every numeric feature."""
    tables = SourceTables(spark, data_dir)
    return drift.compute_feature_shift(
        common.time_split(tables).assign(tables.history(NUMERIC_FEATURES)),
        NUMERIC_FEATURES,
    )
