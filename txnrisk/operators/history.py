"""Point-in-time entity history features that are unaffected by later transactions.

Rows are pre-aggregated per entity and second. Windows are then partitioned by entity and time bucket, which bounds
partition size by the bucket length in seconds. This avoids skew even for an entity with a third of all transactions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.keys import CARD, ENTITY_COLUMNS, build_entity_links, is_sentinel
from txnrisk.functions.values import finite_or_null
from txnrisk.operators.joins import HotKeys
from txnrisk.runtime import materialize
from txnrisk.schema import AMOUNT, ID, SECONDS_PER_DAY, TIME

ENTITY_TIME_KEY = [*ENTITY_COLUMNS, TIME]

_HISTORY_AGGREGATES = {
    **dict.fromkeys(["rows", "cards", "priced", "amount"], F.sum),
    TIME: F.max,
}
_WEEKLY_SUM_MEASURES = ("rows", "priced", "amount")


def compute_entity_history_features(
    keyed_df: DataFrame,
    day_seconds: int = SECONDS_PER_DAY,
    week_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Compute features from strictly earlier activity for each transaction and each of its non-sentinel entities.

    The features are the entity's all-time transaction count, distinct card count and mean amount, the time since its
    last transaction, its transaction counts over the trailing `day_seconds` and `week_seconds`, and its mean amount
    over the trailing `week_seconds`. Labels are not used.
    """
    if min(day_seconds, week_seconds) < 1:
        raise ValueError("both windows must be at least a second long")
    links = materialize(
        build_entity_links(keyed_df, ID, TIME, AMOUNT, CARD.name).filter(~is_sentinel())
    )
    card_first_seen = links.groupBy(*ENTITY_COLUMNS, CARD.name).agg(
        F.min(TIME).alias(TIME), F.lit(1).alias("first_visit")
    )
    per_second_totals = materialize(
        links.unionByName(card_first_seen, allowMissingColumns=True)
        .groupBy(*ENTITY_TIME_KEY)
        .agg(
            F.count(ID).alias("rows"),
            F.count("first_visit").alias("cards"),
            F.count(finite_or_null(AMOUNT)).alias("priced"),
            F.sum(finite_or_null(AMOUNT)).alias("amount"),
        )
    )
    features = _with_prior_activity(
        per_second_totals, day_seconds, week_seconds
    ).selectExpr(
        *ENTITY_TIME_KEY,
        "zeroifnull(past_rows) AS past_rows",
        "zeroifnull(past_cards) AS past_cards",
        f"{TIME} - past_{TIME} AS seconds_since_last",
        "day_rows",
        "week_rows",
        "try_divide(past_amount, past_priced) AS past_mean_amount",
        "try_divide(week_amount, week_priced) AS week_mean_amount",
    )
    joined_df = HotKeys(per_second_totals, ENTITY_TIME_KEY, "rows").join(
        links.select(ID, *ENTITY_TIME_KEY), features
    )
    return joined_df.select(
        ID, "entity_type", *features.columns[len(ENTITY_TIME_KEY) :]
    )


def _with_prior_activity(
    per_second_totals: DataFrame, day_seconds: int, week_seconds: int
) -> DataFrame:
    """Add aggregates of each entity's earlier rows: `past_<measure>` (null if none), `week_<measure>` and `day_rows`.

    Time is split into week-long buckets (`_stretch`). One shuffle co-locates everything a bucket needs: its own rows
    (`_age` 0), rows replicated from `_age` buckets earlier, and daily carry-forward rows (`_age` -1). A trailing week
    sums the earlier rows in the bucket and the replicated rows at most a week old, so amounts are never subtracted.
    """
    bucket_lag = F.col("_age")
    bucket_lags = F.sequence(F.lit(0), F.lit(math.ceil(day_seconds / week_seconds)))
    lag_seconds = bucket_lag.cast("bigint") * week_seconds
    bucketed_df = per_second_totals.withColumns(
        {
            "_stretch": _time_bucket_start(week_seconds),
            "_day": _time_bucket_start(SECONDS_PER_DAY),
        }
    )
    replicated_df = bucketed_df.withColumn("_age", F.explode(bucket_lags)).withColumn(
        "_stretch", F.col("_stretch") + lag_seconds
    )
    bucket_window = Window.partitionBy(*ENTITY_COLUMNS, "_stretch")

    def sum_preceding(name: str, condition: Column, gap_seconds: int = 0) -> Column:
        window = bucket_window.orderBy(TIME).rangeBetween(
            Window.unboundedPreceding, -1 - gap_seconds
        )
        return F.zeroifnull(F.sum(F.when(condition, F.col(name))).over(window))

    rolling_totals = {
        "day_rows": sum_preceding("rows", bucket_lag >= 0)
        - sum_preceding("rows", bucket_lag >= 0, day_seconds)
    }
    for name in _WEEKLY_SUM_MEASURES:
        previous_bucket_sum = F.sum(F.when(bucket_lag == 1, F.col(name))).over(
            bucket_window.orderBy((F.col(TIME) + lag_seconds).desc())
        )
        rolling_totals[f"week_{name}"] = sum_preceding(
            name, bucket_lag == 0
        ) + F.zeroifnull(previous_bucket_sum)
    intraday_window = (
        Window.partitionBy(*ENTITY_COLUMNS, "_stretch", "_day")
        .orderBy(TIME)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        replicated_df.filter(F.isnotnull(TIME))
        .unionByName(_build_carry_forward_rows(bucketed_df))
        .withColumns(rolling_totals)
        .filter(bucket_lag <= 0)
        .withColumns(
            {
                f"past_{name}": agg_fn(name).over(intraday_window)
                for name, agg_fn in _HISTORY_AGGREGATES.items()
            }
        )
        .filter(bucket_lag == 0)
        .drop("_age", "_stretch", "_day")
    )


def _build_carry_forward_rows(bucketed_df: DataFrame) -> DataFrame:
    """Return the cumulative totals and latest timestamp before each of an entity's active days, except its first."""
    prior_days_window = (
        Window.partitionBy(*ENTITY_COLUMNS)
        .orderBy("_stretch", "_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.groupBy(*ENTITY_COLUMNS, "_stretch", "_day")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _HISTORY_AGGREGATES.items())
        )
        .withColumns(
            {
                name: agg_fn(name).over(prior_days_window)
                for name, agg_fn in _HISTORY_AGGREGATES.items()
            }
            | {"_age": F.lit(-1)}
        )
        .filter(F.isnotnull("rows"))
    )


def _time_bucket_start(bucket_seconds: int) -> Column:
    return F.col(TIME) - F.pmod(TIME, F.lit(bucket_seconds))
