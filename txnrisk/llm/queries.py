"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes the full table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bit_sliced, warc
from txnrisk.llm.bpe import BytePairCodec
from txnrisk.llm.cross_entropy import compute_cross_entropy_difference
from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.documents import ID, TEXT
from txnrisk.llm.licences import scan_licences
from txnrisk.llm.quality import QualityModel
from txnrisk.llm.quality_rules import QualityRules
from txnrisk.llm.simhash import find_near_duplicate_groups
from txnrisk.llm.toxicity import Lexicon
from txnrisk.operators.joins import broadcast_if_small
from txnrisk.runtime import (
    materialize,
    create_scratch_dir,
    get_shared_dir,
    repartition_small_input,
)
from txnrisk.sources import files
from txnrisk.sources.tables import SourceTables

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Ordinal grades derived from the `quality` and `toxic` flags in `labels`.
JUNK, READABLE, EXEMPLARY = 0, 1, 2


def held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are never used for training here."""
    return F.crc32(F.col(ID).cast("string")) % 4 == 2


def load_corpus(tables: SourceTables) -> DataFrame:
    """Load all documents. Small inputs are repartitioned across all cores, as processing costs far more than I/O."""
    return repartition_small_input(tables["documents"])


def fit_quality_model(tables: SourceTables) -> QualityModel:
    """Fit a model with the grades junk, readable (well written, but not known to be non-toxic) and exemplary."""
    well_written_grade = F.when(F.col("toxic") == 0, EXEMPLARY).otherwise(READABLE)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") > 0, well_written_grade
    )
    return QualityModel.fit(
        tables["documents"],
        tables["labels"].filter(~held_out()).select(ID, grade.alias("grade")),
    )


def fit_lexicon(tables: SourceTables) -> Lexicon:
    return Lexicon.fit(tables["documents"], tables["labels"].filter(~held_out()))


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the codec from `RANK_FILE` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(
        load_corpus(SourceTables(spark, data_dir)), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return scan_licences(
        load_corpus(SourceTables(spark, data_dir)).select(ID, TEXT)
    ).drop(TEXT)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    tables = SourceTables(spark, data_dir)
    high_quality_ids = broadcast_if_small(
        tables["labels"].filter((F.col("quality") == 1) & ~held_out()).select(ID)
    )
    docs = load_corpus(tables)
    return compute_cross_entropy_difference(
        docs, docs.join(high_quality_ids, ID, "left_semi")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is predicted to be at least readable."""
    tables = SourceTables(spark, data_dir)
    docs = load_corpus(tables).select(ID, held_out().alias("held_out"), TEXT)
    return fit_quality_model(tables).score(docs, min_grade=READABLE).drop(TEXT)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    codec = load_multilingual_codec(tokenizer_dir)
    return codec.decode(
        codec.encode(load_corpus(SourceTables(spark, data_dir)))
    ).select(
        ID,
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for every 50th id, excluding self-matches."""
    vectors = bit_sliced.quantise(
        SourceTables(spark, data_dir)["embeddings"], scale=256
    )
    neighbours = bit_sliced.search(
        bit_sliced.build_index(vectors), vectors.filter("id % 50 = 0"), k=5
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    tables = SourceTables(spark, data_dir)
    return find_contamination(load_corpus(tables), tables["benchmark"]).select(
        ID,
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split."""
    tables = SourceTables(spark, data_dir)
    scored = fit_lexicon(tables).score(load_corpus(tables))
    predicted = (~F.col("keep")).cast("int").alias("predicted")
    return scored.select(
        ID, held_out().alias("held_out"), "score", predicted, "matches", "density"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as monolithic archives, normalise them, and read every record back via the sidecar indexes."""
    output_dir = f"{create_scratch_dir(spark, 'warc')}/seekable"
    with files.temporary_dir(spark, get_shared_dir(spark), "crawl") as crawl_dir:
        archives = warc.write_archives(
            SourceTables(spark, data_dir)["pages"], f"{crawl_dir}/archives", level=1
        )
        if (
            failure := warc.normalise_archives(archives, output_dir)
            .filter("error IS NOT NULL")
            .first()
        ):
            raise OSError(f"{failure.source}: {failure.error}")
    records = warc.read_records(warc.read_index(spark, output_dir)).select(
        "record_type",
        "record_id",
        "refers_to",
        F.col("page_id").cast("bigint"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *(
            F.coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is within the limits for its language and source."""
    results = QualityRules().verdicts(
        load_corpus(SourceTables(spark, data_dir)).select(ID, "lang", "source", TEXT)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        ID,
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


# DuckDB reference implementations of some of the queries, used by the tests.
NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable asked JOIN usable other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), widths AS (
    SELECT DISTINCT least(n_words, 13) AS width FROM placed WHERE kind = 'item'
), windows AS (
    SELECT kind, id, width, start, words[1 : width] AS phrase
    FROM ahead JOIN widths ON len(words) >= width AND (kind = 'document' OR width = least(n_words, 13))
), hits AS (
    SELECT document.id, item.id AS item_id, unnest(range(document.start, document.start + document.width)) AS word
    FROM windows document JOIN windows item USING (phrase)
    WHERE document.kind = 'document' AND item.kind = 'item'
), totals AS (
    SELECT id, count(DISTINCT word) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hit_words >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE kind = 'document'
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS other
    FROM payloads
)
SELECT * EXCLUDE other, if(other IS NULL, 'response', 'revisit') AS record_type, other AS refers_to FROM linked
"""

QUALITY_RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), runs AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeat_words
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals, len(lines) AS n_lines
    FROM texts LEFT JOIN repeated USING (doc_id)
), ratios AS (
    SELECT doc_id, lang, source, unnest([1, 2, 3, 4, 5]) AS rule_no,
        unnest(['word_length', 'symbols', 'capitals', 'duplicate_lines', 'repeated_words']) AS rule,
        unnest([0.4, 0.03, 0.05, 0.1, 0.1]::DOUBLE[]) AS min_spread,
        unnest([
            word_chars / n_words, n_symbols / n_words, n_capitals / word_chars, n_dup_lines / n_lines,
            n_repeat_words / n_words
        ]) AS ratio
    FROM measured WHERE NOT base_failed
), pooled AS (
    SELECT *, [lang, source][1 : depth] AS pool,
        CASE WHEN ratio > 0 THEN 0.99 * pow(1.01 / 0.99, ceil(ln(ratio) / ln(1.01 / 0.99))) ELSE 0 END AS rounded
    FROM ratios, range(3) depths(depth)
), quantiles AS (
    SELECT pool, rule, quantile_disc(rounded, [0.1, 0.5, 0.9]) AS q
    FROM pooled GROUP BY pool, rule HAVING count(*) >= 100 OR len(pool) = 0
), judged AS (
    SELECT doc_id, rule_no, rule, arg_max(
        ratio > q[3] + 3 * greatest(q[3] - q[2], min_spread)
            OR (rule = 'word_length' AND ratio < q[1] - 3 * greatest(q[2] - q[1], min_spread)),
        depth
    ) AS failed
    FROM pooled JOIN quantiles USING (pool, rule) GROUP BY ALL
), failures AS (
    SELECT doc_id, list(rule ORDER BY rule_no) AS rules FROM judged WHERE failed GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rules IS NULL AS kept, coalesce(array_to_string(rules, ','), '') AS failed_rules
FROM measured LEFT JOIN failures USING (doc_id)
"""
