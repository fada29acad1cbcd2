"""Source table schemas, column name constants and feature definitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = "transaction_id"
LABEL = "is_fraud"
TIME = "transaction_dt"
AMOUNT = "transaction_amt"
ARRIVAL = "arrival_dt"
HAS_IDENTITY = "has_identity"

SECONDS_PER_DAY = 86_400


def _numbered_columns(prefix: str, numbers: Iterable[int]) -> list[str]:
    return [f"{prefix}{number}" for number in numbers]


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


TRANSACTION_SCHEMA = StructType(
    _make_fields(LongType(), ID)
    + _make_fields(IntegerType(), LABEL)
    + _make_fields(LongType(), TIME)
    + _make_fields(DoubleType(), AMOUNT)
    + _make_fields(StringType(), "product_cd")
    + _make_fields(LongType(), "card1")
    + _make_fields(DoubleType(), "card2", "card3")
    + _make_fields(StringType(), "card4")
    + _make_fields(DoubleType(), "card5")
    + _make_fields(StringType(), "card6")
    + _make_fields(DoubleType(), "addr1", "addr2", "dist1", "dist2")
    + _make_fields(StringType(), "p_emaildomain", "r_emaildomain")
    + _make_fields(
        DoubleType(),
        *_numbered_columns("c", range(1, 15)),
        *_numbered_columns("d", range(1, 16)),
    )
    + _make_fields(StringType(), *_numbered_columns("m", range(1, 10)))
    + _make_fields(DoubleType(), *_numbered_columns("v", range(1, 340)))
)

# Suffixes of the numeric id_NN columns; all others are strings.
_NUMERIC_IDENTITY_FIELDS = {1, 2, 3, 4, 5, 6, 9, 10, 11, 13, 14, 17, 18, 19, 20, 32}

IDENTITY_SCHEMA = StructType(
    _make_fields(LongType(), ID)
    + [
        StructField(
            f"id_{n:02d}",
            DoubleType() if n in _NUMERIC_IDENTITY_FIELDS else StringType(),
        )
        for n in range(1, 39)
    ]
    + _make_fields(StringType(), "device_type", "device_info")
)

# Live transactions and their labels arrive separately, and each row has its own arrival time.
LIVE_SCHEMA = StructType(
    [
        StructField(ARRIVAL, LongType()) if f.name == LABEL else f
        for f in TRANSACTION_SCHEMA
    ]
)
LABEL_SCHEMA = StructType(
    _make_fields(LongType(), ID, ARRIVAL) + _make_fields(IntegerType(), LABEL)
)

PREDICTION_TEXT_SCHEMA = StructType(
    _make_fields(LongType(), ID)
    + _make_fields(StringType(), "model_name", "score_text")
)

# Source v columns used by the models, in model input order.
_MODEL_V_COLUMNS = """
    v1 v3 v4 v6 v8 v11 v13 v14 v17 v20 v23 v26 v27 v30 v36 v37 v40 v41 v44 v47 v48 v54 v56 v59 v62 v65 v67 v68 v70
    v76 v78 v80 v82 v86 v88 v89 v91 v96 v98 v99 v104 v284 v285 v286 v291 v294 v297 v303 v305 v307 v309 v310 v320
    v281 v283 v289 v296 v301 v314
""".split()

# Default features, in model input order.
NUMERIC_FEATURES = (
    AMOUNT,
    "dist1",
    *_numbered_columns("c", range(1, 15)),
    *"d2 d3 d4 d5 d10 d11 d15 id_01 id_02 id_05 id_06 id_11".split(),
    *_MODEL_V_COLUMNS,
)
CATEGORICAL_FEATURES = tuple("""
    id_13 id_14 m1 m2 m3 m5 m6 m7 m8 m9 id_12 id_16 id_27 id_28 id_29 id_35 id_36 id_37 id_38
    product_cd m4 id_15 id_34
    """.split())


@dataclass(frozen=True)
class Features:
    """An ordered selection of numeric and categorical feature columns."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def present_in(self, df: DataFrame, exclude: Iterable[str] = ()) -> Features:
        """Return the features present in `df`, omitting those in `exclude`."""
        available_columns = set(df.columns) - set(exclude)
        return Features(
            tuple(name for name in self.numeric if name in available_columns),
            tuple(name for name in self.categorical if name in available_columns),
        )


MODEL_FEATURES = Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES)

# Features monitored for drift.
MONITORED_FEATURES = Features(
    numeric=(AMOUNT, "dist1", "c1", "c2", "d2", "d3", "id_01", "id_02", "v1", "v3"),
    categorical=("product_cd", "id_13", "id_14", "m1", "m4", "id_15", "id_34"),
)


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise a ValueError listing any required `columns` that are missing from `df`."""
    available_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in available_columns]
    if missing_columns:
        raise ValueError(f"{input_name} lacks the columns {missing_columns}")
