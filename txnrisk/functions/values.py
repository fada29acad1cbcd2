"""Cleaning, parsing and formatting of scalar values.

The `*_sql` functions return SQL strings, because a projection over hundreds of columns is much faster to build with
one `selectExpr` call than column by column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that are treated as null in source files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

FLOATING_TYPES = ("double", "float")

DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?+ *+"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    return f"double('{value!r}')"


def string_array_sql(values: Iterable[str]) -> str:
    """Build a string array literal. Values are hex-encoded so their contents are never interpreted as SQL."""
    literals = (f"X'{value.encode().hex()}'" for value in values)
    return f"CAST(array({', '.join(literals)}) AS array<string>)"


def finite_or_null_sql(number: str) -> str:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def finite_or_null(name: str) -> Column:
    return F.expr(finite_or_null_sql(quote_identifier(name)))


def is_present_sql(expr: str, data_type: str) -> str:
    """Build a predicate that checks `expr` is non-null and, for floating-point types, finite."""
    return (
        f"(abs({expr}) < double('inf')) <=> true"
        if data_type in FLOATING_TYPES
        else f"{expr} IS NOT NULL"
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null_sql(quote_identifier(name))} AS {quote_identifier(name)}"
                if data_type in FLOATING_TYPES
                else quote_identifier(name)
            )
            for name, data_type in df.dtypes
        )
    )


def to_string_sql(expr: str, data_type: str) -> str:
    """Cast `expr` to a string. Floating-point values use plain decimal notation (315.0), never scientific (1.0E7)."""
    if data_type not in FLOATING_TYPES:
        return f"string({expr})"
    return (
        f"if({expr} = 0 OR (abs({expr}) >= 1e-3 AND abs({expr}) < 1e7), string({expr}), "
        f"format_number({finite_or_null_sql(expr)}, '0.0' || repeat('#', 340)))"
    )


def replace_null_tokens_sql(expr: str) -> str:
    """Replace strings listed in `NULL_TOKENS` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({expr} IN ({tokens}), NULL, {expr})"


def parse_decimal_sql(expr: str) -> str:
    """Parse a string as a finite double, or null if invalid. Unlike a cast, rejects '0.5f', 'NaN' and hexadecimal."""
    return rf"if({expr} RLIKE r'\A{DECIMAL_PATTERN}\z', {finite_or_null_sql(f'try_cast({expr} AS double)')}, NULL)"


def parse_digits_sql(expr: str) -> str:
    """Parse a string containing only ASCII digits as a bigint, or null if invalid."""
    return rf"if({expr} RLIKE r'\A[0-9]+\z', try_cast({expr} AS bigint), NULL)"


def parse_decimal(name: str) -> Column:
    return F.expr(parse_decimal_sql(quote_identifier(name)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Preserves nulls, unlike `least` and `greatest`."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
