"""Naive reference implementations of the GNNs, evaluated node by node over a single adjacency list."""

import zlib

import numpy as np

from txnrisk.functions.keys import ENTITY_TYPES


class DenseGraph:
    """Transaction nodes come first, in input order; `heard[node]` lists incoming edges as (source, relation) pairs."""

    def __init__(self, numeric_features, codes, keys, categorical, silent=()):
        self.numbers = np.asarray(numeric_features)
        self.codes = np.asarray(codes)
        self.categorical = categorical
        self.size = len(self.numbers)
        self.entities = sorted(
            {
                (type_idx, key)
                for row in keys
                for type_idx, key in enumerate(row)
                if key is not None
            }
        )
        entity_index = {entity: self.size + i for i, entity in enumerate(self.entities)}
        self.heard = [[] for _ in range(self.size + len(self.entities))]
        for node, row in enumerate(keys):
            for type_idx, key in enumerate(row):
                if key is not None:
                    self.heard[node].append(
                        (entity_index[type_idx, key], 2 * type_idx + 1)
                    )
                    if node not in silent:
                        self.heard[entity_index[type_idx, key]].append(
                            (node, 2 * type_idx)
                        )

    def encode(self, weights):
        features = [self.numbers]
        for name, codes in zip(self.categorical, self.codes.T):
            table = weights[f"embed.{name}"]
            features.append(table[np.minimum(codes + 1, len(table) - 1)])
        vectors = list(
            np.hstack(features) @ weights["project.transaction.weight"].T
            + weights["project.transaction.bias"]
        )
        for type_idx, key in self.entities:
            name = ENTITY_TYPES[type_idx]
            embedding = weights[f"embed.{name}"][
                zlib.crc32(key.encode()) % len(weights[f"embed.{name}"])
            ]
            vectors.append(
                weights[f"project.{name}.weight"] @ embedding
                + weights[f"project.{name}.bias"][0]
            )
        return np.array(vectors)

    def vectors(self, weights, conv_type, num_layers):
        hetero_convs = {
            "RGCN": _apply_relational_conv,
            "TYPED_SAGE": _apply_hetero_mean_conv,
            "TYPED_GAT": _apply_hetero_attention_conv,
        }
        conv = {"SAGE": _apply_mean_conv, "GAT": _apply_attention_conv, **hetero_convs}[
            conv_type
        ]
        states = self.encode(weights)
        for layer_idx in range(num_layers):
            layer = _get_weights_by_prefix(weights, f"layer{layer_idx}.")
            states = np.maximum(states, 0) if layer_idx else states
            states = np.array(
                [
                    conv(layer, states, node, in_edges)
                    for node, in_edges in enumerate(self.heard)
                ]
            )
        return states

    def logits(self, weights, conv_type, num_layers):
        vectors = self.vectors(weights, conv_type, num_layers)
        return (
            vectors[: self.size] @ weights["output.weight"].T + weights["output.bias"]
        )

    def scores(self, weights, conv_type, num_layers):
        logits = self.logits(weights, conv_type, num_layers)
        return 1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))


def _get_weights_by_prefix(weights, prefix):
    return {
        name.removeprefix(prefix): tensor
        for name, tensor in weights.items()
        if name.startswith(prefix)
    }


def _apply_mean_conv(layer, states, node, heard):
    mean = (
        states[[source for source, _ in heard]].mean(0) if heard else 0 * states[node]
    )
    return layer["self"] @ states[node] + layer["neighbor"] @ mean + layer["bias"][0]


def _average_by_relation(states, heard):
    relations = {relation for _, relation in heard}
    return {
        rel_id: states[
            [source for source, relation in heard if relation == rel_id]
        ].mean(0)
        for rel_id in relations
    }


def _apply_relational_conv(layer, states, node, heard):
    output = layer["self"] @ states[node] + layer["bias"][0]
    for relation, mean in _average_by_relation(states, heard).items():
        output = (
            output
            + sum(layer["mix"][relation, i] * layer[f"basis{i}"] for i in range(4))
            @ mean
        )
    return output


def _apply_hetero_mean_conv(layer, states, node, heard):
    means = _average_by_relation(states, heard)
    relations = (1, 3, 5, 7) if not means or min(means) % 2 else means
    return sum(
        layer[f"self{rel_id}"] @ states[node]
        + layer[f"neighbor{rel_id}"] @ means.get(rel_id, 0 * states[node])
        + layer[f"bias{rel_id}"][0]
        for rel_id in relations
    )


def _apply_attention_conv(layer, states, node, heard):
    head_outputs = []
    for head in range(len(layer["att_src"])):
        messages = (
            states[[node, *(source for source, _ in heard)]] @ layer[f"head{head}"].T
        )
        logits = (
            messages @ layer["att_src"][head] + messages[0] @ layer["att_dst"][head]
        )
        logits = np.where(logits < 0, 0.2 * logits, logits)
        head_outputs.append(
            np.average(messages, axis=0, weights=np.exp(logits - logits.max()))
        )
    return np.mean(head_outputs, axis=0) + layer["bias"][0]


def _apply_hetero_attention_conv(layer, states, node, heard):
    output = 0 * states[node]
    for rel_id in {relation for _, relation in heard}:
        output = output + _apply_attention_conv(
            _get_weights_by_prefix(layer, f"relation{rel_id}."),
            states,
            node,
            [edge for edge in heard if edge[1] == rel_id],
        )
    return output
