"""Wide-to-long reshaping, so that a single aggregation can cover any number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import (
    finite_or_null,
    quote_identifier,
    string_array_sql,
    to_string_sql,
)

# With many more columns than this, Spark's generated code is too large for the JVM to JIT-compile.
COLUMNS_PER_SCAN = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def unpivot(
    df: DataFrame, value_exprs: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one (passthrough columns, column_no, value) row per input row and SQL expression, including nulls.

    Columns are read in small batches. With columnar formats each column is still read once, as in a single scan,
    but every batch gets compiled code and its own tasks.
    """
    quoted_columns = [quote_identifier(name) for name in passthrough_columns]
    return union_all(
        df.selectExpr(
            *quoted_columns,
            f"posexplode(array({', '.join(value_exprs[offset : offset + COLUMNS_PER_SCAN])})) AS (position, value)",
        ).selectExpr(*quoted_columns, f"position + {offset} AS column_no", "value")
        for offset in range(0, max(len(value_exprs), 1), COLUMNS_PER_SCAN)
    )


def unpivot_as_double(
    df: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, replacing NaN and infinities with null."""
    return unpivot(
        df,
        [f"double({quote_identifier(name)})" for name in columns],
        passthrough_columns,
    ).withColumn("value", finite_or_null("value"))


def unpivot_as_string(
    df: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as strings."""
    dtypes = dict(df.dtypes)
    return unpivot(
        df,
        [to_string_sql(quote_identifier(name), dtypes[name]) for name in columns],
        passthrough_columns,
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map the `column_no` produced by `unpivot` back to its column name."""
    return F.expr(f"{string_array_sql(columns)}[column_no]")
