"""Audit reports for validating an operator's output against another implementation or a later run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.chat import INSTRUCT_TEMPLATE, ChatTemplate
from txnrisk.llm.whitening import EMBEDDING, Whitening, is_valid_vector
from txnrisk.runtime import run_concurrently, temporarily_materialized


def compute_chat_digests(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format and re-parse each conversation, then hash its turns and the text selected by its loss mask.

    Partial SHA-256 digests cannot be merged, so each conversation is a single row here and several copies of it must
    fit in task memory. `ChatTemplate.format` itself processes conversations in chunks and has no such limit.
    """
    chats_df = template.format(turns_df, turns_per_part=None, mask_out_of_order=False)
    parsed_df = chats_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "learned": template.loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "status",
        "first_bad_turn",
    )


def build_whitening_report(df: DataFrame, n_components: int) -> DataFrame:
    """Whiten integer (vec_id, embedding) vectors and return one row per valid input row and component.

    The model is fitted on the deduplicated vectors, and `n` is their count. With S as their sum, `deviation` is the
    exact value of |n x - S|^2 for a vector x, or null on bigint overflow. `explained` is the component's explained
    variance ratio, and `identity_error` measures how far the covariance of the distinct vectors' `whitened` values is
    from the identity matrix.
    """
    valid_df = df.filter(is_valid_vector()).select(
        "vec_id", F.col(EMBEDDING).cast("array<bigint>")
    )
    with temporarily_materialized(valid_df.select(EMBEDDING).distinct()) as distinct_df:
        exploded_df = distinct_df.select(F.posexplode(EMBEDDING))
        model, sums = run_concurrently(
            df.sparkSession,
            lambda: Whitening.fit(distinct_df),
            exploded_df.groupBy("pos").agg(F.try_sum("col")).collect,
        )
        identity_error = model.identity_error(distinct_df, n_components)
    totals = F.lit([total for _, total in sorted(sums)]).cast("array<bigint>")
    explained = F.lit(model.explained[:n_components].tolist()).cast("array<double>")
    return (
        model.transform(valid_df, n_components)
        .select(
            "vec_id",
            _sum_squared_deviations(model.n_rows, totals).alias("deviation"),
            "whitened",
        )
        .select("vec_id", "deviation", F.posexplode("whitened").alias("no", "whitened"))
        .select(
            "vec_id",
            (F.col("no") + 1).alias("component"),
            F.lit(model.n_rows).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("no")].alias("explained"),
            F.lit(identity_error).alias("identity_error"),
        )
    )


def _sum_squared_deviations(n: int, totals: Column) -> Column:
    def compute_deviation(x: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(F.zeroifnull(x), F.lit(n)), total)

    deviations = F.zip_with(EMBEDDING, totals, compute_deviation)
    return F.aggregate(
        deviations,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
