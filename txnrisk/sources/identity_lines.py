"""Strict parsing of incoming identity CSV lines.

Spark's CSV reader repairs malformed quoting and accepts numbers such as '1f'. Lenient parsing is unsafe for input that
overwrites stored records, so each line is validated against RFC 4180 with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from txnrisk.functions.values import (
    parse_decimal_sql,
    parse_digits_sql,
    quote_identifier,
    replace_null_tokens_sql,
)
from txnrisk.schema import IDENTITY_SCHEMA
from txnrisk.sources.raw_csv import FIELD_PATTERN

_UNQUOTE_FIELD_SQL = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""


def parse_lines(lines_df: DataFrame, schema: StructType = IDENTITY_SCHEMA) -> DataFrame:
    """Drop header and empty lines, then add a `status` column and, where it is 'ok', the typed `record`.

    Other statuses report the first validation error: 'bad_shape' (malformed quoting or wrong field count), 'bad_key'
    (the first field is not a plain bigint) and 'bad_number'.
    """
    field_exprs = [parse_digits_sql("fields[0]")]
    bad_number_checks = ["false"]
    for index, field in list(enumerate(schema))[1:]:
        field_sql = f"fields[{index}]"
        if field.dataType == DoubleType():
            field_exprs.append(parse_decimal_sql(field_sql))
            bad_number_checks.append(
                f"({field_sql} IS NOT NULL AND record.{quote_identifier(field.name)} IS NULL)"
            )
        else:
            field_exprs.append(field_sql)
    record_sql = ", ".join(
        f"{expr} AS {quote_identifier(name)}"
        for expr, name in zip(field_exprs, schema.names, strict=True)
    )

    is_well_formed = F.col("line_text").rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(schema) - 1}}}\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    status = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("record")[schema.names[0]].isNull(), "bad_key")
        .when(F.expr(" OR ".join(bad_number_checks)), "bad_number")
        .otherwise("ok")
    )
    return (
        lines_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
        .withColumn("fields", F.when(is_well_formed, raw_fields))
        .withColumn(
            "fields", F.expr(f"transform(fields, field -> {_UNQUOTE_FIELD_SQL})")
        )
        .withColumn(
            "fields",
            F.expr(f"transform(fields, field -> {replace_null_tokens_sql('field')})"),
        )
        .withColumn("record", F.expr(f"struct({record_sql})"))
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            F.when(F.col("status") == "ok", F.col("record")).alias("record"),
        )
    )
