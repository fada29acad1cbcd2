"""Composite string keys that identify a transaction's card, device, network and locality."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import finite_or_null_sql, quote_identifier, to_string_sql
from txnrisk.schema import ID, SECONDS_PER_DAY, TIME

log = logging.getLogger(__name__)

# Placeholders for a missing key part and for a card whose first day of use is unknown.
MISSING_PART = "nan"
UNKNOWN_ANCHOR = "-9999"


@dataclass(frozen=True)
class KeyDefinition:
    """Definition of a composite entity key, built by concatenating the `parts` columns with underscores.

    If `missing_limit` or more parts are missing, the key is `sentinel` instead. `age_column` holds the days since the
    entity was first used. Subtracting the transaction day gives a nearly constant value per entity, which is appended
    to the key.
    """

    name: str
    parts: tuple[str, ...]
    sentinel: str | None = None
    missing_limit: int | None = None
    age_column: str | None = None

    def __post_init__(self) -> None:
        if (self.sentinel is None) != (self.missing_limit is None):
            raise ValueError(
                f"key {self.name} needs both a sentinel and a missing limit, or neither"
            )

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (*self.parts, self.age_column, TIME) if self.age_column else self.parts

    def column(self, types: Mapping[str, str]) -> Column:
        """Build the key expression, given the data types of the source columns."""
        parts = [
            f"coalesce({to_string_sql(quote_identifier(part), types[part])}, '{MISSING_PART}')"
            for part in self.parts
        ]
        anchor = [self._anchor_sql()] if self.age_column else []
        key = F.expr(f"concat_ws('_', {', '.join(parts + anchor)})")
        if self.sentinel is None:
            return key
        missing_count = F.expr(
            " + ".join(f"int({part} = '{MISSING_PART}')" for part in parts)
        )
        return F.when(missing_count >= self.missing_limit, self.sentinel).otherwise(key)

    def _anchor_sql(self) -> str:
        day = f"{finite_or_null_sql(quote_identifier(self.age_column))} - {TIME} / {SECONDS_PER_DAY}D"
        return f"coalesce(string(try_cast({day} AS bigint)), format_number({day}, '0'), '{UNKNOWN_ANCHOR}')"


# The parts, sentinels and missing limits of the four standard keys.
CARD = KeyDefinition(
    "card_id", ("card1", "addr1", "card2", "card5", "card6"), age_column="d1"
)
DEVICE = KeyDefinition(
    "device_profile_id",
    ("id_30", "id_31", "id_32", "id_33", "device_type", "device_info"),
    "missing_device",
    3,
)
NETWORK = KeyDefinition(
    "network_profile_id", ("id_17", "id_19", "id_20"), "missing_network", 2
)
LOCALITY = KeyDefinition("locality_id", ("addr1", "addr2"), "missing_locality", 2)

STANDARD_KEYS = (CARD, DEVICE, NETWORK, LOCALITY)

# Lenient keys used in exploration: the card key includes the time, and the device key needs only two non-missing parts.
LENIENT_KEYS = (
    replace(CARD, parts=(*CARD.parts, TIME)),
    replace(DEVICE, missing_limit=5),
    NETWORK,
    LOCALITY,
)

ENTITY_TYPES = tuple(key.name for key in STANDARD_KEYS)
KEY_SOURCE_COLUMNS = tuple(
    dict.fromkeys(name for key in STANDARD_KEYS for name in key.source_columns)
)

# The columns that identify an entity in long-format tables.
ENTITY_COLUMNS = ["entity_type", "entity_key"]


def with_entity_keys(
    df: DataFrame, keys: Sequence[KeyDefinition] = STANDARD_KEYS
) -> DataFrame:
    """Add one column per key. Keys with missing source columns are skipped with a warning."""
    types = dict(df.dtypes)
    key_columns = {}
    for key in keys:
        missing_columns = [name for name in key.source_columns if name not in types]
        if missing_columns:
            log.warning(
                "skipping key %s: the input lacks %s", key.name, missing_columns
            )
        else:
            key_columns[key.name] = key.column(types)
    return df.withColumns(key_columns)


def build_key_snapshot(
    df: DataFrame, keys: Sequence[KeyDefinition] = STANDARD_KEYS
) -> DataFrame:
    """Return each transaction's id, time and entity keys, the only columns needed to build the graph."""
    keyed_df = with_entity_keys(df, keys)
    return keyed_df.select(
        ID, TIME, *(key.name for key in keys if key.name in keyed_df.columns)
    )


def build_entity_links(
    keyed_df: DataFrame, *passthrough_cols: str, types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Unpivot to one (passthrough columns, entity_type, entity_key) row per transaction and non-null key."""
    key_names = [name for name in types if name in keyed_df.columns]
    links = F.array(
        *(
            F.struct(
                F.lit(name).alias(ENTITY_COLUMNS[0]),
                F.col(name).alias(ENTITY_COLUMNS[1]),
            )
            for name in key_names
        )
    )
    return keyed_df.select(*passthrough_cols, F.inline(links)).filter(
        F.col("entity_key").isNotNull()
    )


def is_sentinel(keys: Sequence[KeyDefinition] = STANDARD_KEYS) -> Column:
    """Return whether a row's (entity_type, entity_key) is the sentinel for an unknown entity."""
    condition = F.lit(False)
    for key in keys:
        if key.sentinel is not None:
            condition |= (F.col("entity_type") == key.name) & (
                F.col("entity_key") == key.sentinel
            )
    return condition
