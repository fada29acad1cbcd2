"""Graph neural network architecture, weights and persistence."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.arrays import ArrowColumn, pack_matrix, to_list_array, to_matrix
from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.models.gnn.attention import AttentionLayer, TypedAttentionLayer
from txnrisk.models.gnn.embeddings import (
    CRC_MASK,
    generate_component_salts,
    generate_normal_vectors,
)
from txnrisk.models.gnn.layers import (
    Layer,
    RelationalLayer,
    SageLayer,
    Shapes,
    Tensors,
    TypedSageLayer,
)
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import Features
from txnrisk.sources.runs import TABLE_SCHEMAS, RunTables, read_settings, read_run_table

LAYER_TYPES: dict[str, type[Layer]] = {
    "SAGE": SageLayer,
    "TYPED_SAGE": TypedSageLayer,
    "RGCN": RelationalLayer,
    "GAT": AttentionLayer,
    "TYPED_GAT": TypedAttentionLayer,
}

# Up to this cardinality, a feature's embedding is stored with the weights as a lookup table. Above it, tasks
# generate the same vectors from its salts, so the number of categories is unbounded.
MAX_TABULATED_CATEGORIES = 1_024


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. `conv_type` is a key of `LAYER_TYPES`.

    With no graph layers, the encoder feeds the output layer directly. By default every entity has its own embedding.
    With `entity_rows`, entities of a type instead share a stored table of that many rows, indexed by their key's CRC-32.
    """

    conv_type: str = "SAGE"
    hidden_channels: int = 128
    num_layers: int = 3
    gat_heads: int = 4
    embedding_dim_other: int = 32
    entity_rows: int | None = None

    def __post_init__(self) -> None:
        if self.conv_type not in LAYER_TYPES:
            raise ValueError(
                f"unknown conv_type {self.conv_type!r}; choose from {list(LAYER_TYPES)}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Architecture:
        kwargs = {
            field.name: settings[field.name]
            for field in fields(cls)
            if settings.get(field.name) is not None
        }
        missing = sorted({"conv_type", "hidden_channels", "num_layers"} - kwargs.keys())
        if missing:
            raise ValueError(f"the run's settings lack {missing}")
        return cls(**kwargs)

    def settings(self) -> dict[str, Any]:
        return {
            "model_type": "homo" if self.conv_type in ("SAGE", "GAT") else "hetero",
            **asdict(self),
        }

    @property
    def layer_type(self) -> type[Layer]:
        return LAYER_TYPES[self.conv_type]

    @property
    def share_width(self) -> int:
        return self.layer_type.share_width(self.hidden_channels, self.gat_heads)

    def trained_shapes(self) -> Shapes:
        """Return the shapes of the trainable layer and output tensors. Encoders stay frozen after initialization."""
        layer_shapes = self.layer_type.shapes(self.hidden_channels, self.gat_heads)
        shapes = {
            f"layer{i}.{name}": shape
            for i in range(self.num_layers)
            for name, shape in layer_shapes.items()
        }
        return shapes | {
            "output.weight": (2, self.hidden_channels),
            "output.bias": (1, 2),
        }

    def projection_shapes(self, input_widths: Mapping[str, int]) -> Shapes:
        return {
            f"project.{node_type}.{name}": shape
            for node_type, width in input_widths.items()
            for name, shape in (
                ("weight", (self.hidden_channels, width)),
                ("bias", (1, self.hidden_channels)),
            )
        }


@dataclass(frozen=True)
class Network:
    """Named weight matrices, validated against an architecture and feature set. Raises ValueError on a mismatch."""

    architecture: Architecture
    features: Features
    weights: Tensors

    def __post_init__(self) -> None:
        self._require(
            [
                _resolve_embedding_name(self.weights, name)
                for name in (*self.features.categorical, *ENTITY_TYPES)
            ]
        )
        expected = self.architecture.projection_shapes(
            _get_input_widths(self.features, self.weights)
        )
        expected |= self.architecture.trained_shapes()
        self._require(expected)
        for name, shape in expected.items():
            if self.weights[name].shape != shape:
                raise ValueError(
                    f"tensor {name} has shape {self.weights[name].shape}, not {shape}"
                )

    @classmethod
    def seeded(
        cls, architecture: Architecture, preprocessor: Preprocessor, seed: int = 42
    ) -> Network:
        """Initialize with standard normal embeddings, zero biases and uniform weights within +/- 1 / sqrt(fan_in)."""
        embedding_shapes = {
            s.feature: (_embedding_table_size(s.category_count), s.embedding_width)
            for s in preprocessor.categorical
        }
        embedding_shapes |= dict.fromkeys(
            ENTITY_TYPES, (architecture.entity_rows, architecture.embedding_dim_other)
        )
        rng, weights = np.random.default_rng(seed), {}
        for name, (n_rows, width) in embedding_shapes.items():
            salts = generate_component_salts(seed, name, width)
            weights |= (
                {f"embed.{name}": generate_normal_vectors(salts, np.arange(n_rows))}
                if n_rows
                else {f"salts.{name}": salts}
            )
        shapes = (
            architecture.projection_shapes(
                _get_input_widths(preprocessor.features, weights)
            )
            | architecture.trained_shapes()
        )
        for name, shape in shapes.items():
            weights[name] = (
                np.zeros(shape)
                if ".bias" in name
                else rng.uniform(-1, 1, shape) / np.sqrt(shape[1])
            )
        return cls(architecture, preprocessor.features, weights)

    @classmethod
    def load(
        cls,
        tables: RunTables,
        run_id: str,
        features: Features,
        architecture: Architecture | None = None,
    ) -> Network:
        """Load the network of a saved run. The architecture defaults to the one in the run's settings."""
        if architecture is None:
            settings = read_settings(tables, run_id)
            if settings.get("num_nodes_per_type") is None:
                raise ValueError(
                    f"run {run_id!r} records no node counts, so it never finished an epoch"
                )
            architecture = Architecture.from_settings(settings)
        return cls(architecture, features, read_tensors(tables, run_id))

    def with_trained(self, values: np.ndarray) -> Network:
        """Return a copy with the trainable tensors taken from a flat vector in `trained_vector` order."""
        shapes = self.architecture.trained_shapes()
        parts = np.split(
            values,
            np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes.values()])[:-1],
        )
        trained = {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts, strict=True)
        }
        return replace(self, weights={**self.weights, **trained})

    def trained_vector(self, tensors: Tensors | None = None) -> np.ndarray:
        """Flatten the trainable weights, or `tensors` with the same names (such as gradients), into one vector."""
        tensors = self.weights if tensors is None else tensors
        return np.concatenate(
            [tensors[name].ravel() for name in self.architecture.trained_shapes()]
        )

    def layer_weights(self, layer_idx: int) -> Tensors:
        prefix = f"layer{layer_idx}."
        return {
            name.removeprefix(prefix): tensor
            for name, tensor in self.weights.items()
            if name.startswith(prefix)
        }

    def transaction_encoder(self) -> Callable[[ArrowColumn, ArrowColumn], np.ndarray]:
        """Return an executor-side function that encodes `numbers` and `codes` as initial hidden vectors.

        Embedding row 0 is reserved for unseen categories.
        """
        embedders = [
            _make_embedder(self.weights, name) for name in self.features.categorical
        ]
        weight = self.weights["project.transaction.weight"]
        bias = self.weights["project.transaction.bias"]

        def encode(numbers: ArrowColumn, codes: ArrowColumn) -> np.ndarray:
            embedding_indices = to_matrix(codes).T + 1
            embeddings = [
                embed(indices)
                for embed, indices in zip(embedders, embedding_indices, strict=True)
            ]
            return np.hstack([to_matrix(numbers), *embeddings]) @ weight.T + bias

        return encode

    def transaction_vectors(self, packed: bool = False) -> Column:
        """Return a column expression over the graph view that computes each row's initial hidden vector."""
        encoder = self.transaction_encoder()

        @F.arrow_udf("binary" if packed else "array<double>")
        def encode(numbers: pa.Array, codes: pa.Array) -> pa.Array:
            vectors = encoder(numbers, codes)
            return pack_matrix(vectors) if packed else to_list_array(vectors)

        return encode("numbers", "codes")

    def entity_vectors(self, entity_type: str, checksums: np.ndarray) -> np.ndarray:
        """Compute the initial hidden vectors for entities of one type from their key checksums."""
        weight = self.weights[f"project.{entity_type}.weight"]
        bias = self.weights[f"project.{entity_type}.bias"]
        return self.entity_embeddings(entity_type, checksums) @ weight.T + bias

    def entity_embeddings(self, entity_type: str, checksums: np.ndarray) -> np.ndarray:
        """Return the raw embeddings that `entity_vectors` projects to the hidden dimension."""
        if (salts := self.weights.get(f"salts.{entity_type}")) is not None:
            return generate_normal_vectors(salts, checksums)
        table = self.weights[f"embed.{entity_type}"]
        return table[(checksums & CRC_MASK) % len(table)]

    def _require(self, names: Sequence[str] | Shapes) -> None:
        missing = [name for name in names if name not in self.weights]
        if missing:
            raise ValueError(f"the weights lack the tensors {missing}")


def read_tensors(
    tables: RunTables, run_id: str, table: str = "saved_weights"
) -> dict[str, np.ndarray]:
    arrow_table = (
        read_run_table(tables, table, run_id)
        .select("tensor", "n_rows", "n_cols", "weights")
        .toArrow()
    )
    tensors = {}
    for name, n_rows, n_cols, values in zip(*arrow_table.columns, strict=True):
        flat_values = values.values.to_numpy(zero_copy_only=False)
        if (
            len(flat_values) != n_rows.as_py() * n_cols.as_py()
            or not np.isfinite(flat_values).all()
        ):
            raise ValueError(
                f"tensor {name} of run {run_id!r} does not hold {n_rows} x {n_cols} finite numbers"
            )
        tensors[name.as_py()] = flat_values.reshape(n_rows.as_py(), n_cols.as_py())
    return tensors


def tensors_to_dataframe(spark: SparkSession, tensors: Tensors) -> DataFrame:
    rows = ((name, *tensor.shape, tensor.ravel()) for name, tensor in tensors.items())
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["saved_weights"])


def _resolve_embedding_name(weights: Tensors, name: str) -> str:
    """Return the tensor name of an embedding, which is stored as either generator salts or a lookup table."""
    return f"salts.{name}" if f"salts.{name}" in weights else f"embed.{name}"


def _embedding_table_size(num_categories: int) -> int | None:
    return num_categories + 1 if num_categories <= MAX_TABULATED_CATEGORIES else None


def _make_embedder(
    weights: Tensors, feature: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping row indices to a feature's embeddings. Indices past a table's end use its last row."""
    if (salts := weights.get(f"salts.{feature}")) is not None:
        return partial(generate_normal_vectors, salts)
    return partial(np.take, weights[f"embed.{feature}"], axis=0, mode="clip")


def _get_input_widths(features: Features, weights: Tensors) -> dict[str, int]:
    categorical_width = sum(
        weights[_resolve_embedding_name(weights, name)].shape[1]
        for name in features.categorical
    )
    entity_widths = {
        name: weights[_resolve_embedding_name(weights, name)].shape[1]
        for name in ENTITY_TYPES
    }
    return {"transaction": len(features.numeric) + categorical_width, **entity_widths}
