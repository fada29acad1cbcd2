import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_documents import EDGE_CASE_ROWS, sort_rows, with_conflicting_columns
from tests.llm.test_simhash import groups
from tests.support.compare import to_pandas
from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.queries import load_multilingual_codec
from txnrisk.runtime import materialize
from txnrisk.sources import files
from txnrisk.sources.tables import SourceTables


def test_each_stage_produces_expected_output_on_sample_corpus(
    spark, medium_dir, medium_sql, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert not any(
                files.exists(spark, path)
                for input_files, _ in stage_inputs[1:]
                for path in input_files
            )
            stage_inputs.append((docs.inputFiles(), materialize(docs)))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, medium_dir)
    tables = SourceTables(spark, medium_dir)
    stage_outputs = [*(snapshot for _, snapshot in stage_inputs[1:]), tokens_df]
    assert [df.dtypes for df in stage_outputs[:-1]] == [tables["documents"].dtypes] * 4
    readable, non_toxic, deduped, decontaminated = map(to_pandas, stage_outputs[:-1])

    labels = medium_sql("FROM labels")
    retention_rate = labels.doc_id.isin(readable.doc_id).groupby(labels.quality).mean()
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.98
    labels = labels[labels.doc_id.isin(readable.doc_id)]
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.97 and retention_rate[1] < 0.3
    assert deduped.text.is_unique and not non_toxic.text.is_unique
    assert set(deduped.doc_id) == {
        min_id for _, _, min_id in groups(non_toxic[["doc_id", "text"]].values.tolist())
    }

    before, after = (
        to_pandas(find_contamination(docs, tables["benchmark"]))
        for docs in stage_outputs[2:4]
    )
    assert (
        set(decontaminated.doc_id)
        == set(before.doc_id[~before.contaminated])
        != set(before.doc_id)
    )
    assert not after.n_hit.any() and set(before.text[before.n_hit == 0]) <= set(
        decontaminated.text
    )
    assert (decontaminated.n_chars == decontaminated.text.str.len()).all()
    decoded_df = (
        load_multilingual_codec()
        .decode(tokens_df)
        .select("doc_id", F.col("decoded").cast("string"))
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        zip(decontaminated.doc_id.tolist(), decontaminated.text)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, name, stage
):
    docs = odd_docs.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "keep", "score", "fingerprint", "contaminated", "spans"
    )
    result_df = stage(spark, docs, small_dir)
    if name == "tokenization":
        assert (
            result_df.drop("token_ids", "n_tokens").collect()
            == docs.drop("text").collect()
        )
    else:
        assert result_df.columns == docs.columns
        output_rows = result_df.collect()
        assert 0 < len(output_rows) <= len(EDGE_CASE_ROWS) and set(output_rows) <= set(
            docs.collect()
        )
    assert stage(spark, docs.limit(0), small_dir).collect() == []


def test_accepts_minimal_schema_and_overwrites_existing_token_columns(
    spark, small_dir, odd_docs
):
    clean_df = corpus_pipeline.remove_benchmark_contamination(
        spark, odd_docs, small_dir
    )
    assert clean_df.collect() == odd_docs.collect()
    tokens_df = corpus_pipeline.tokenize(
        spark, clean_df.withColumn("n_tokens", F.lit("stale")), small_dir
    )
    assert dict(tokens_df.dtypes) == {
        "doc_id": "bigint",
        "n_tokens": "bigint",
        "token_ids": "array<int>",
    }
