"""Ingestion and export jobs: raw file loads, identity upserts, key validation and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.keys import CARD, with_entity_keys
from txnrisk.functions.values import nullify_non_finite
from txnrisk.operators.joins import (
    MAX_BROADCAST_ROWS,
    deduplicate_records,
    join_identity,
    get_latest_per_key,
)
from txnrisk.operators.reshape import union_all
from txnrisk.operators.sampling import draw_balanced_sample
from txnrisk.operators.timeline import (
    SKIPPED_ROWS,
    TimeSplit,
    select_recent_transactions,
)
from txnrisk.operators.validation import (
    summarize_key_counts,
    filter_invalid_keys,
    count_keys,
)
from txnrisk.runtime import (
    cached,
    run_concurrently,
    materialize,
    repartition_small_input,
    write_and_read,
)
from txnrisk.schema import (
    HAS_IDENTITY,
    ID,
    IDENTITY_SCHEMA,
    LABEL,
    TIME,
    TRANSACTION_SCHEMA,
)
from txnrisk.sources import files
from txnrisk.sources.csv_reader import read_csv
from txnrisk.sources.identity_lines import parse_lines
from txnrisk.sources.keyed_table import KeyedTable
from txnrisk.sources.origins import IDENTITY, TRANSACTION, ColumnLineage
from txnrisk.sources.raw_csv import write_source_files

# Maps each input table to its key columns and its parent transaction table.
KEYED_INPUTS = {
    "txns": ([ID], None),
    "txn_identities": ([ID], "txns"),
    "new_txns": ([ID], None),
    "new_identities": ([ID], "new_txns"),
    "eval_scores": ([ID, "model_name"], "txns"),
    "review_scores": ([ID, "model_name"], "new_txns"),
}


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading raw CSV sources. `rows` limits the load to a recent subset of transactions.

    `drop_repeats` deduplicates transactions, which shuffles the wide rows; disable it if the files have no duplicates.
    A malformed line fails the job unless a `quarantine` directory is set, in which each load creates a new version.
    """

    rows: int | None = None
    drop_repeats: bool = True
    quarantine: str | None = None


def read_csv_sources(
    spark: SparkSession,
    transaction_path: str,
    identity_path: str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Read and join the transaction and identity CSVs, adding `has_identity`. Files without labels get null labels.

    Each column's metadata records its source. If a name appears in both sources, the identity column gets the prefix
    `identity_`.
    """
    quarantine_path = options.quarantine and files.create_version(
        spark, options.quarantine
    )

    def read_source(name: str, path: str, schema: StructType) -> DataFrame:
        return read_csv(
            spark, path, schema, quarantine_path and f"{quarantine_path}/{name}"
        )

    transactions, identities = run_concurrently(
        spark,
        partial(read_source, "transactions", transaction_path, TRANSACTION_SCHEMA),
        partial(read_source, "identities", identity_path, IDENTITY_SCHEMA),
    )
    if quarantine_path:
        files.publish_version(
            spark,
            quarantine_path,
            {"transactions": transaction_path, "identities": identity_path},
        )
    lineage = ColumnLineage.of_sources(transactions.columns, identities.columns)
    transactions = lineage.as_joined(transactions, TRANSACTION)
    identities = lineage.as_joined(identities, IDENTITY)
    if LABEL not in transactions.columns + identities.columns:
        transactions = transactions.withColumn(LABEL, F.lit(None).cast("int"))
    if options.drop_repeats:
        transactions = deduplicate_records(transactions)
    if options.rows is not None:
        # Selecting the recent subset takes several passes, so materialize to avoid re-parsing the CSV.
        transactions = materialize(transactions)
    return lineage.mark(load_recent(transactions, identities, options.rows))


def load_recent(
    transactions: DataFrame,
    identities: DataFrame,
    row_limit: int | None,
    skip: int = SKIPPED_ROWS,
) -> DataFrame:
    """Filter both inputs to the ids from `select_recent_transactions` and join them, adding `has_identity`."""
    if row_limit is not None:
        recent_ids = select_recent_transactions(
            transactions.select(ID, TIME), row_limit, skip
        ).select(ID)
        recent_ids = (
            F.broadcast(recent_ids) if row_limit <= MAX_BROADCAST_ROWS else recent_ids
        )
        transactions, identities = (
            df.join(recent_ids, ID, "left_semi") for df in (transactions, identities)
        )
    return join_identity(transactions, identities, flag=HAS_IDENTITY)


def load_csv_sources(
    spark: SparkSession,
    transaction_path: str,
    identity_path: str,
    output_path: str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Join the transaction and identity CSVs and write the wide table as Parquet, so later jobs avoid CSV parsing."""
    return write_and_read(
        read_csv_sources(spark, transaction_path, identity_path, options), output_path
    )


def consolidate_deliveries(
    spark: SparkSession,
    transaction_path: str,
    identity_path: str,
    table_path: str,
    transaction_export_path: str,
    identity_export_path: str,
    options: LoadOptions = LoadOptions(),
    compressed: bool = False,
) -> DataFrame:
    """Load files with differing schemas into the joined table, then export each source with a unified schema.

    Each export contains every transaction and the union of the columns in that source's files. If `compressed` is set,
    the files are written as gzip.
    """
    joined_df = load_csv_sources(
        spark, transaction_path, identity_path, table_path, options
    )
    write_source_files(
        joined_df, transaction_export_path, identity_export_path, compressed=compressed
    )
    return joined_df


def ingest_csv(
    spark: SparkSession, path: str, output_path: str, schema: StructType | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write typed records from any CSV files with a transaction id, and quarantine malformed lines.

    All columns are kept. Those not declared in `schema` are inferred as the narrowest lossless type.
    """
    quarantine_path = f"{output_path}/quarantine"
    records = read_csv(
        spark, path, schema or StructType(), quarantine_path, plain_keys=True
    )
    return write_and_read(records, f"{output_path}/records"), spark.read.parquet(
        quarantine_path
    )


def ingest_identity_lines(
    lines: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed records, and quarantine the rest with their source, raw text and rejection reason."""
    with cached(parse_lines(repartition_small_input(lines))) as parsed_df:
        is_valid = F.col("status") == "ok"
        records, quarantine_df = run_concurrently(
            lines.sparkSession,
            partial(
                write_and_read,
                parsed_df.filter(is_valid).select("line_id", "record.*"),
                f"{output_path}/records",
            ),
            partial(
                write_and_read,
                parsed_df.filter(~is_valid).drop("record"),
                f"{output_path}/quarantine",
            ),
        )
    return records, quarantine_df


def get_or_create_identity_table(
    spark: SparkSession, path: str, initial_df: DataFrame | None = None
) -> KeyedTable:
    """Return the identity table, creating it from `initial_df` (if given) when it does not exist yet.

    Each record has the `line_id` of its source line, or null if it came from the initial load.
    """
    table = KeyedTable(spark, path, [ID], "line_id")
    if initial_df is not None and not table.exists():
        table.upsert(
            nullify_non_finite(deduplicate_records(initial_df)).withColumn(
                "line_id", F.lit(None).cast("bigint")
            )
        )
    return table


def upsert_identities(
    table: KeyedTable, lines: DataFrame, transactions: DataFrame, unmatched_path: str
) -> None:
    """Upsert the full record with the highest `line_id` per transaction. Unmatched records go to `unmatched_path`.

    The upsert is idempotent, and batches may be applied in any order.
    """
    records = parse_lines(repartition_small_input(lines)).select(
        "line_id", F.inline(F.array_compact(F.array("record")))
    )
    known_ids = transactions.select(ID).distinct().withColumn("known", F.lit(True))
    latest_df = materialize(
        get_latest_per_key(records, [ID], "line_id").join(known_ids, ID, "left")
    )
    run_concurrently(
        table.spark,
        partial(table.upsert, latest_df.filter("known").drop("known")),
        partial(
            get_or_create_identity_table(table.spark, unmatched_path).upsert,
            latest_df.filter("known IS NULL").drop("known"),
        ),
    )


def validate_sources(tables: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Count duplicate, orphan and missing keys in every keyed input, and write the duplicate and orphan keys."""
    per_table_counts = [
        count_keys(name, tables[name], key_columns, tables[parent] if parent else None)
        for name, (key_columns, parent) in KEYED_INPUTS.items()
    ]
    key_counts = materialize(union_all(per_table_counts))
    filter_invalid_keys(key_counts).write.parquet(output_path)
    return summarize_key_counts(
        key_counts,
        {name: parent is not None for name, (_, parent) in KEYED_INPUTS.items()},
    )


def export_splits(
    history: DataFrame,
    split: TimeSplit,
    output_path: str,
    mode: str = "errorifexists",
    compressed: bool = False,
) -> None:
    """Export the joined history as raw files, partitioned into `transaction/split=...` and `identity/split=...`.

    If the input already has a `split` column, it is preserved and the partitions are named `time_split=...`.
    If `compressed` is set, the files are written as gzip.
    """
    partition_column = "split"
    while partition_column in map(str.lower, history.columns):
        partition_column = f"time_{partition_column}"
    export_df = split.assign(nullify_non_finite(history), partition_column)
    lineage = ColumnLineage.of_joined(history)
    paths = f"{output_path}/transaction", f"{output_path}/identity"
    write_source_files(export_df, *paths, [partition_column], mode, lineage, compressed)


def export_demo_sample(
    test_df: DataFrame, output_path: str, size: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a class-balanced sample of joined test rows, write them as new raw files and return the sample."""
    sample_df = draw_balanced_sample(
        with_entity_keys(test_df.select(ID, LABEL, *CARD.source_columns), [CARD]),
        size,
        seed,
    )
    if ids := [row[ID] for row in sample_df.collect()]:
        write_source_files(
            test_df.filter(F.col(ID).isin(ids)),
            f"{output_path}/transaction",
            f"{output_path}/identity",
        )
    return sample_df
