"""Join helpers that handle duplicate rows and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import ID, require_columns

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 4_096
MAX_SALTS = 4_096
ROWS_PER_SALT = 10_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if there are at most `max_rows` rows. Triggers a count, so pass a stored or cached table."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def get_latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the highest-version row for each key, ranking nulls lowest. Each task shuffles only one row per key."""
    latest_first_window = Window.partitionBy(*key).orderBy(F.desc_nulls_last(version))
    return (
        rows.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def deduplicate_records(rows: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, assuming duplicates are identical.

    On wide tables, query planning is much faster than with `dropDuplicates`.
    """
    id_window = Window.partitionBy(ID).orderBy(ID)
    return (
        rows.withColumn("_copy", F.row_number().over(id_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def deduplicate_stored_records(rows: DataFrame) -> DataFrame:
    """Apply `deduplicate_records` to a stored table only if it has duplicate ids, to avoid an unnecessary sort."""
    return (
        rows
        if rows.groupBy(ID).count().filter("count > 1").isEmpty()
        else deduplicate_records(rows)
    )


def join_identity(
    transactions: DataFrame, identities: DataFrame, flag: str | None = None
) -> DataFrame:
    """Left-join each transaction's identity record. `flag` names an optional boolean column that indicates a match.

    Spark knows that the records are unique by id, so it eliminates the join from plans that read none of their columns.

    A shuffle hash join with the records as the build side avoids sorting or spilling the wide transactions. It also
    prevents a broadcast, as Spark mistakes a narrow projection of the records for a small table regardless of row count.
    """
    require_columns(transactions, [ID], "the transaction table")
    require_columns(identities, [ID], "the identity table")
    unique_identities = identities.dropDuplicates([ID])
    if flag is None:
        return transactions.join(unique_identities.hint("shuffle_hash"), ID, "left")
    joined_df = transactions.join(
        unique_identities.withColumn(flag, F.lit(True)).hint("shuffle_hash"), ID, "left"
    )
    return joined_df.withColumn(flag, F.col(flag).isNotNull())


class HotKeys:
    """Detect skewed join keys and salt them to spread their rows across multiple tasks.

    At most `MAX_HOT_KEYS` key hashes are kept and broadcast, so a key excluded by this limit has at most
    1 / `MAX_HOT_KEYS` of the rows. The choice of salted keys affects only load balance, never the join result.
    """

    def __init__(
        self, key_counts: DataFrame, key: Sequence[str], size: str = "count"
    ) -> None:
        """Find hot keys in `key_counts`, which has one row per key with its row count in the column named by `size`."""
        self._key = list(key)
        hot_keys = (
            key_counts.filter(F.col(size) > ROWS_PER_SALT)
            .select(F.xxhash64(*key), size)
            .orderBy(F.desc(size))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        self._salts = {
            key_hash: min(-(-row_count // ROWS_PER_SALT), MAX_SALTS)
            for key_hash, row_count in hot_keys
        }

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> HotKeys:
        return cls(rows.groupBy(*key).count(), key)

    def join(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner", row_id: str = ID
    ) -> DataFrame:
        """Join `rows` to `lookup`, which must have one row per key. Hot keys are salted by a hash of `row_id`."""
        if not self._salts:
            return rows.join(lookup, self._key, how)
        salted_df = self._with_salts(rows).withColumn(
            "_salt", F.pmod(F.hash(row_id), F.col("_salts"))
        )
        replicated_lookup = self._with_salts(lookup).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        return (
            salted_df.drop("_salts")
            .join(replicated_lookup.drop("_salts"), [*self._key, "_salt"], how)
            .drop("_salt")
        )

    def _with_salts(self, table: DataFrame) -> DataFrame:
        salt_counts = create_small_dataframe(
            table.sparkSession, self._salts.items(), "_key_hash bigint, _salts int"
        )
        hashed_df = table.withColumn("_key_hash", F.xxhash64(*self._key))
        return (
            hashed_df.join(F.broadcast(salt_counts), "_key_hash", "left")
            .drop("_key_hash")
            .fillna({"_salts": 1})
        )
