"""Raw transaction, identity and prediction files: UTF-8 CSV with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.runtime import run_concurrently
from txnrisk.schema import ID
from txnrisk.sources import files
from txnrisk.sources.origins import SOURCES, ColumnLineage

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear on long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip files are not splittable, so keep them small.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 20_000,
}


@dataclass(frozen=True)
class PredictionHeader:
    """Column names for a prediction file."""

    id_name: str = ID
    score_name: str = "score"


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compressed: bool = False,
) -> None:
    """Write CSV part files, optionally gzipped. Nulls and empty strings become empty fields; `mode` is a Spark save mode."""
    options = CSV_OPTIONS | GZIP_WRITE_OPTIONS if compressed else CSV_OPTIONS
    rows.write.options(**options, emptyValue="").partitionBy(*partition_by).mode(
        mode
    ).csv(path)


def write_lines(lines_df: DataFrame, header: Sequence[str], path: str) -> None:
    """Write `line_text` values verbatim to part files that each begin with the header row."""
    num_partitions = lines_df.sparkSession.sparkContext.defaultParallelism
    headers_df = lines_df.sparkSession.range(num_partitions).select(
        "id", F.lit(True), F.lit(",".join(header))
    )
    body_df = lines_df.select(
        F.pmod(F.xxhash64("*"), F.lit(num_partitions)), F.lit(False), "line_text"
    )
    partitioned_df = (
        headers_df.union(body_df)
        .toDF("part", "is_header", "line_text")
        .repartitionById(num_partitions, F.col("part").cast("int"))
    )
    partitioned_df.sortWithinPartitions(F.desc("is_header")).select(
        "line_text"
    ).write.text(path)


def write_source_files(
    joined_df: DataFrame,
    transaction_path: str,
    identity_path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    lineage: ColumnLineage | None = None,
    compressed: bool = False,
) -> None:
    """Split the joined table into transaction and identity outputs, each containing every row.

    Source columns are routed and restored to their original names using `lineage`, or the column metadata by default.
    """
    lineage = lineage or ColumnLineage.of_joined(joined_df.drop(*partition_by))
    writers = (
        partial(
            write_csv,
            lineage.as_delivered(joined_df, source, *partition_by),
            path,
            partition_by,
            mode,
            compressed,
        )
        for source, path in zip(SOURCES, (transaction_path, identity_path), strict=True)
    )
    run_concurrently(joined_df.sparkSession, *writers)


def write_predictions(
    scores_df: DataFrame, path: str, header: PredictionHeader = PredictionHeader()
) -> None:
    """Write each transaction's id and fraud probability."""
    write_csv(
        scores_df.select(ID, "score").toDF(header.id_name, header.score_name), path
    )


def read_predictions(
    spark: SparkSession, path: str, score_type: str = "double"
) -> DataFrame:
    """Read a two-column prediction file as (transaction_id, score), ignoring the column names in its header."""
    reader = spark.read.options(**CSV_OPTIONS).schema(
        f"{ID} bigint, score {score_type}"
    )
    return reader.csv(files.require_path(spark, path, "prediction file"))
