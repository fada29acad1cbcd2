"""Imputation, scaling and categorical encoding, fitted once on the train split and reused for all later data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.dictionary import index_of_sql
from txnrisk.functions.values import quote_identifier, string_array_sql, to_string_sql
from txnrisk.operators.fitting import (
    MISSING_CATEGORY,
    VOCABULARY_SCHEMA,
    CategoryState,
    NumericState,
    build_category_states,
    fit_numeric,
    fit_vocabulary,
    require_numeric_features,
    select_within_budget,
)
from txnrisk.operators.joins import HotKeys
from txnrisk.operators.reshape import column_name
from txnrisk.runtime import run_concurrently, create_small_dataframe
from txnrisk.schema import MODEL_FEATURES, Features, require_columns
from txnrisk.sources import files

UNSEEN_CODE = -1
MAX_ONE_HOT_CATEGORIES = 10
MAX_EMBEDDING_WIDTH = 32
# Size limit for the broadcast dictionary shared by large vocabularies, including per-entry overhead.
MAX_DICTIONARY_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 96


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state that builds the feature views for the graph and tree models.

    The graph view has the arrays `numbers` and `codes`. The tree view has one array, `features`: the same numeric
    values, then ordinal codes for large vocabularies, then one-hot indicators for small ones. Using arrays keeps query
    plans small and avoids case-insensitive column name collisions between indicators such as m6_T and m6_t.
    """

    numeric: Sequence[NumericState]
    categorical: Sequence[CategoryState]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Features = MODEL_FEATURES,
        strategy: str = "median",
        max_one_hot: int = MAX_ONE_HOT_CATEGORIES,
        max_embedding_width: int = MAX_EMBEDDING_WIDTH,
    ) -> Preprocessor:
        require_columns(train, features.columns)

        def fit_categories() -> tuple[list[CategoryState], DataFrame]:
            vocabulary = fit_vocabulary(train, features.categorical)
            return (
                build_category_states(
                    vocabulary, features.categorical, max_one_hot, max_embedding_width
                ),
                vocabulary,
            )

        numeric, (categorical, vocabulary) = run_concurrently(
            train.sparkSession,
            lambda: fit_numeric(train, features.numeric, strategy),
            fit_categories,
        )
        return cls(numeric, categorical, vocabulary)

    def save(self, path: str) -> None:
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        state = {
            "numeric": list(map(asdict, self.numeric)),
            "categorical": list(map(asdict, self.categorical)),
        }
        columns = {
            "graph_columns": self.features.columns,
            "tree_columns": self.tree_columns,
        }
        files.write_json(
            self.vocabulary.sparkSession, f"{path}/state.json", state | columns
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        state = files.read_json(
            spark, files.require_path(spark, f"{path}/state.json", "fitted state")
        )
        try:
            numeric = [NumericState(**entry) for entry in state["numeric"]]
            categorical = [CategoryState(**entry) for entry in state["categorical"]]
        except (KeyError, TypeError) as error:
            raise ValueError(f"the fitted state at {path} is malformed") from error
        return cls(
            numeric,
            categorical,
            spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary"),
        )

    @property
    def features(self) -> Features:
        return Features(
            tuple(s.feature for s in self.numeric),
            tuple(s.feature for s in self.categorical),
        )

    @property
    def tree_columns(self) -> list[str]:
        """The element names of the tree view's `features` array."""
        return [
            *self.features.numeric,
            *(name for name, _, _ in self._tree_encodings()),
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value or category code; other columns pass through."""
        prepared_df, feature_exprs = self._encodings(rows)
        return prepared_df.selectExpr(
            *(
                f"{feature_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
                for name in rows.columns
            )
        )

    def graph_view(self, rows: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return the passthrough columns, `numbers` and `codes`. Unseen categories get code -1. Supports streaming."""
        prepared_df, feature_exprs = self._encodings(rows)
        return prepared_df.selectExpr(
            *map(quote_identifier, passthrough_columns),
            f"CAST(array({', '.join(feature_exprs[name] for name in self.features.numeric)}) AS array<double>) AS numbers",
            f"CAST(array({', '.join(feature_exprs[name] for name in self.features.categorical)}) AS array<int>) AS codes",
        )

    def tree_view(self, rows: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return the passthrough columns and `features`. Unseen categories are one-hot encoded as all zeros."""
        return self.graph_view(rows, *passthrough_columns).select(
            *passthrough_columns, self.tree_features()
        )

    def tree_features(self) -> Column:
        """Return the tree view's `features` as an expression over the graph view."""
        encoded_sql = ", ".join(
            f"double({expr})" for _, _, expr in self._tree_encodings()
        )
        return F.expr(f"concat(numbers, array({encoded_sql}))").alias("features")

    def sparse_tree_encodings(
        self, rows: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Return the tree view's codes and nonzero indicators as (column_name, column_no, encoded_value) rows."""
        feature_indices = [
            feature_index for _, feature_index, _ in self._tree_encodings()
        ]
        stack_entries = []
        for index, state in enumerate(self.categorical):
            offset = len(self.numeric) + feature_indices.index(index)
            stack_entries += [
                (
                    f"{offset} + nullif(codes[{index}], {UNSEEN_CODE}), 1"
                    if state.one_hot
                    else f"{offset}, codes[{index}]"
                )
            ]
        return (
            self.graph_view(rows, *passthrough_columns)
            .selectExpr(
                *passthrough_columns,
                f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (column_no, encoded_value)",
            )
            .filter("column_no IS NOT NULL")
            .select(
                *passthrough_columns,
                column_name(self.tree_columns).alias("column_name"),
                "column_no",
                "encoded_value",
            )
        )

    def numeric_table(self) -> DataFrame:
        schema = "feature string, missing_count bigint, fill_value double, mean_value double, scale_value double"
        return create_small_dataframe(
            self.vocabulary.sparkSession, map(astuple, self.numeric), schema
        )

    def encoding_table(self) -> DataFrame:
        """Return each categorical feature's cardinality, tree encoding and embedding width."""
        rows = []
        for state in self.categorical:
            encoding, column_count = (
                ("one_hot", state.category_count) if state.one_hot else ("ordinal", 1)
            )
            rows.append(
                (
                    state.feature,
                    state.category_count,
                    encoding,
                    column_count,
                    state.embedding_width,
                )
            )
        schema = "feature string, category_count bigint, tree_encoding string, tree_columns int, embedding_width int"
        return create_small_dataframe(self.vocabulary.sparkSession, rows, schema)

    def _encodings(self, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return `rows` joined to any large vocabularies, and the SQL expression that encodes each feature."""
        require_columns(rows, self.features.columns)
        require_numeric_features(rows, self.features.numeric)
        dtypes = dict(rows.dtypes)
        feature_exprs = {state.feature: state.scaled_sql() for state in self.numeric}
        broadcast_features = self._dictionary_features()
        for index, state in enumerate(self.categorical):
            category = f"coalesce({to_string_sql(quote_identifier(state.feature), dtypes[state.feature])}, '{MISSING_CATEGORY}')"
            if state.categories is not None:
                feature_exprs[state.feature] = index_of_sql(state.categories, category)
                continue
            if state.feature in broadcast_features:
                join_key = F.expr(
                    f"'{broadcast_features.index(state.feature) + 1}:' || {category}"
                )
                dictionary_df = self._dictionary(broadcast_features).toDF(
                    "_entry", f"_code{index}"
                )
                rows = rows.join(
                    F.broadcast(dictionary_df), join_key == F.col("_entry"), "left"
                ).drop("_entry")
            else:
                rows = self._join_code(
                    rows, state.feature, F.expr(category), f"_code{index}"
                )
            feature_exprs[state.feature] = f"coalesce(_code{index}, {UNSEEN_CODE})"
        return rows, feature_exprs

    def _dictionary_features(self) -> list[str]:
        """Select large vocabularies that fit in the broadcast dictionary, smallest first, using fit-time sizes."""
        estimated_bytes = {
            state.feature: 2 * state.category_bytes
            + _BYTES_PER_ENTRY * state.category_count
            for state in self.categorical
            if state.categories is None and state.category_bytes is not None
        }
        return select_within_budget(estimated_bytes, MAX_DICTIONARY_BYTES)

    def _dictionary(self, features: Sequence[str]) -> DataFrame:
        """Build a (key, code) lookup table. Keys include the feature position, so all features share one broadcast."""
        position_sql = f"array_position({string_array_sql(features)}, feature)"
        return self.vocabulary.filter(F.col("feature").isin(features)).selectExpr(
            f"{position_sql} || ':' || category", "code"
        )

    def _tree_encodings(self) -> list[tuple[str, int, str]]:
        """Return (name, feature index, SQL expression over `codes`) for each encoded tree column."""
        indexed_states = list(enumerate(self.categorical))
        ordinals = [
            (state.feature, index, f"codes[{index}]")
            for index, state in indexed_states
            if not state.one_hot
        ]
        indicators = [
            (f"{state.feature}_{category}", index, f"codes[{index}] = {code}")
            for index, state in indexed_states
            if state.one_hot
            for code, category in enumerate(state.categories)
        ]
        return ordinals + indicators

    def _join_code(
        self, rows: DataFrame, feature: str, category: Column, name: str
    ) -> DataFrame:
        """Join a vocabulary that is too large to broadcast, spreading hot keys across tasks to limit skew."""
        vocabulary_df = self.vocabulary.filter(
            F.col("feature") == feature
        ).withColumnRenamed("category", "_category")
        keyed_df = rows.withColumn("_category", category)
        # Key frequencies cannot be counted on a stream, so use the hot keys from training instead.
        hot_keys = (
            HotKeys(vocabulary_df, ["_category"], "train_rows")
            if rows.isStreaming
            else HotKeys.of(keyed_df, ["_category"])
        )
        return hot_keys.join(
            keyed_df,
            vocabulary_df.select("_category", F.col("code").alias(name)),
            "left",
        ).drop("_category")
