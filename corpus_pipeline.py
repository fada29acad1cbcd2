"""Turn raw documents into training tokens: filter by quality and toxicity, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the source table directory, which it uses to fit
its model or read the benchmark. Null text is treated as empty, duplicate rows count as near duplicates, and empty
input produces empty output. Only `doc_id` and `text` are required; other columns pass through regardless of name,
except for the two that tokenization overwrites. Texts are never truncated, and each stage uses up to about 20 bytes
of memory per byte of the longest text.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.decontamination import decontaminate
from txnrisk.llm.documents import TEXT, get_unused_column_name
from txnrisk.llm.queries import (
    READABLE,
    load_corpus,
    fit_lexicon,
    fit_quality_model,
    load_multilingual_codec,
)
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.runtime import materialize, temporarily_materialized
from txnrisk.sources.tables import SourceTables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rates as more likely low quality than readable."""
    return fit_quality_model(SourceTables(spark, sf_dir)).select(
        docs, min_grade=READABLE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the fitted toxicity lexicon."""
    return fit_lexicon(SourceTables(spark, sf_dir)).select(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest, updating `n_chars` if present."""
    benchmark = SourceTables(spark, sf_dir)["benchmark"]
    length_col = get_unused_column_name(docs, "length")
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return decontaminate(docs, benchmark)
    clean_df = decontaminate(docs.withColumn(length_col, F.length(TEXT)), benchmark)
    n_chars = F.when(F.length(TEXT) < F.col(length_col), F.length(TEXT)).otherwise(
        F.col("n_chars")
    )
    return clean_df.withColumn("n_chars", n_chars).drop(length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its reversible encoding, `token_ids`, and the token count, `n_tokens`.

    Existing columns with these two names are overwritten.
    """
    return load_multilingual_codec().encode(docs).drop(TEXT)


STAGES = [
    ("quality", filter_by_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", remove_benchmark_contamination),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output as Parquet in the shared folder until the next is written."""
    docs, (*filters, (_, final_stage)) = (
        load_corpus(SourceTables(spark, sf_dir)),
        STAGES,
    )
    with ExitStack() as cleanup_stack:
        for _, stage in filters:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    temporarily_materialized(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))
