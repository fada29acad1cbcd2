import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.odd_documents import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from txnrisk.runtime import create_small_dataframe


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_small_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def medium_sql(medium_dir):
    """Return a function that runs DuckDB SQL against the medium-scale corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
    return lambda statement: connection.sql(statement).to_arrow_table().to_pandas()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def with_rows(small_dir, tmp_path):
    """Return a function that copies a small-scale table to `tmp_path` with rows appended and returns the result."""

    def write_table(name, rows):
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        extra_rows = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            table := pa.concat_tables([table, extra_rows]), tmp_path / f"{name}.parquet"
        )
        return table

    return write_table
