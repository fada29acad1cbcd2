"""Deterministic seeded embeddings, with one vector per category and per entity.

Encoders are frozen, so each vector can be derived from just the seed and the category or entity. Every task generates
the same vector, entity embeddings stay stable as the graph grows, and no lookup table has to hold a billion cards.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.arrays import to_list_array
from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.models.gnn.dropout import splitmix64_mix
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.runtime import create_small_dataframe

CRC_MASK = 2**32 - 1


def checksum_sql(key: str) -> str:
    """Return a SQL expression for a 63-bit hash of an entity key. The low 32 bits are the key's CRC-32."""
    return (
        f"shiftleft(shiftrightunsigned(xxhash64({key}), 33), 32) | crc32(binary({key}))"
    )


def generate_component_salts(seed: int, name: str, width: int) -> np.ndarray:
    """Generate the row of salts that defines a feature's or entity type's embedding. Each is exact in float64."""
    bits = np.random.SeedSequence([seed, zlib.crc32(name.encode())]).generate_state(
        width, np.uint64
    )
    return (bits >> 11).astype(np.float64)[None]


def generate_normal_vectors(salts: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Generate independent standard normal components for each member ID using the Box-Muller transform."""
    bits = splitmix64_mix(
        splitmix64_mix(members.astype(np.uint64))[:, None] + salts.astype(np.uint64)
    )
    u1, u2 = (((sample >> 12) + 0.5) / 2**52 for sample in (bits, splitmix64_mix(bits)))
    return np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)


def build_category_embeddings(preprocessor: Preprocessor, seed: int) -> DataFrame:
    """Return the seeded embeddings of all categorical features as (embedding_name, row_no, member_key, vector) rows.

    Row 0 of each feature has a null key and is reserved for unseen values. A category's row is its code plus one.
    """
    unseen_df = create_small_dataframe(
        preprocessor.vocabulary.sparkSession,
        zip(preprocessor.features.categorical),
        "feature string",
    )
    categories_df = preprocessor.vocabulary.unionByName(
        unseen_df, allowMissingColumns=True
    )
    members = categories_df.selectExpr(
        "feature", "zeroifnull(code + 1L) AS row_no", "category", "row_no AS member"
    )
    return _with_vectors(
        members, {s.feature: s.embedding_width for s in preprocessor.categorical}, seed
    )


def build_embedding_tables(
    preprocessor: Preprocessor, entities_df: DataFrame, entity_width: int, seed: int
) -> DataFrame:
    """Return the embeddings that a network with this seed uses, for all categories and indexed entity nodes."""
    nodes = entities_df.selectExpr(
        "entity_type", "node_index", "entity_key", checksum_sql("entity_key")
    )
    return build_category_embeddings(preprocessor, seed).union(
        _with_vectors(nodes, dict.fromkeys(ENTITY_TYPES, entity_width), seed)
    )


def _with_vectors(
    members: DataFrame, widths: Mapping[str, int], seed: int
) -> DataFrame:
    salts = {
        name: generate_component_salts(seed, name, width)
        for name, width in widths.items()
    }

    @F.arrow_udf("array<double>")
    def generate_vectors(names: pa.Array, member_ids: pa.Array) -> pa.Array:
        rows_by_name = {name: np.flatnonzero(pc.equal(names, name)) for name in salts}
        vectors = [
            to_list_array(
                generate_normal_vectors(salts[name], member_ids.to_numpy()[rows])
            )
            for name, rows in rows_by_name.items()
        ]
        return pa.concat_arrays(vectors).take(
            np.concatenate(list(rows_by_name.values())).argsort()
        )

    renamed_df = members.toDF("embedding_name", "row_no", "member_key", "member")
    return renamed_df.withColumn(
        "vector", generate_vectors("embedding_name", "member")
    ).drop("member")
