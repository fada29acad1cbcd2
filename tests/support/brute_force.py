"""Brute-force, single-machine reference implementations of the queries. Method names match the query names."""

import csv
import json
import math
import re
from functools import cached_property

import duckdb
import numpy as np
import pandas as pd

from tests.support.dense_network import DenseGraph
from txnrisk.functions.keys import ENTITY_TYPES
from txnrisk.queries.result_sql import load_result_sql
from txnrisk.schema import (
    CATEGORICAL_FEATURES,
    ID,
    IDENTITY_SCHEMA,
    LABEL,
    NUMERIC_FEATURES,
    TIME,
)

TABLES = (
    "txns txn_identities new_txns new_identities identity_lines eval_scores review_scores "
    "saved_trees saved_runs saved_weights"
).split()
NUMBERS = list(NUMERIC_FEATURES)
CODES = list(CATEGORICAL_FEATURES)
KEYS = list(ENTITY_TYPES)
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
DISPLAY_COLUMNS = ["id_02", "id_31", "device_info"]


def auc(labels, scores):
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (
        (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        if n_pos and n_neg
        else None
    )


def quality(labels, scores):
    is_fraud, scores = np.asarray(labels) == 1, np.asarray(scores)
    tp = (is_fraud & (scores > 0.5)).sum()
    fp = (~is_fraud & (scores > 0.5)).sum()
    fn = is_fraud.sum() - tp
    tn = (~is_fraud).sum() - fp
    roc_auc = auc(labels, scores)
    return {
        "row_count": len(scores),
        "auc": roc_auc,
        "average_precision": (
            None
            if roc_auc is None
            else np.mean([is_fraud[scores >= s].mean() for s in scores[is_fraud]])
        ),
        "precision_fraud": tp / max(tp + fp, 1),
        "recall_fraud": tp / max(tp + fn, 1),
        "f1_fraud": 2 * tp / max(2 * tp + fp + fn, 1),
        "f1_macro": tp / max(2 * tp + fp + fn, 1) + tn / max(2 * tn + fp + fn, 1),
        **dict(tp=tp, fp=fp, fn=fn, tn=tn),
    }


def components(edges):
    """Map each vertex to the smallest vertex in its connected component using union-find."""
    parent = {}

    def find_root(vertex):
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in list(parent)}


def compute_reference_screening(df):
    """Classify pandas DataFrame columns as sparse, constant, redundant or kept, correlating one pair at a time."""

    def compute_correlation(x, y):
        both_present = ~np.isnan(x + y)
        pair = [values[both_present].astype(np.longdouble) for values in (x, y)]
        return (
            round(float(np.corrcoef(pair)[0, 1]), 9)
            if all(len(set(values)) > 1 for values in pair)
            else 0
        )

    selected, records = {}, []
    for name in df.nunique().sort_values(ascending=False, kind="stable").index:
        values, n_missing, n_distinct = (
            df[name].to_numpy(float),
            df[name].isna().sum(),
            df[name].nunique(),
        )
        correlations = (
            (other, compute_correlation(values, selected[other])) for other in selected
        )
        if 100 * n_missing > 85 * len(df) or n_distinct < 2:
            result = (
                "sparse" if 100 * n_missing > 85 * len(df) else "constant",
                None,
                None,
            )
        else:
            result = next(
                (("redundant", *item) for item in correlations if abs(item[1]) > 0.75),
                ("kept", None, None),
            )
        selected |= {name: values} if result[0] == "kept" else {}
        records.append((name, n_missing, n_distinct, *result))
    column_names = (
        "column_name missing_count distinct_count status covered_by correlation"
    )
    return pd.DataFrame(records, columns=column_names.split())


class BruteForceReference:
    def __init__(self, folder):
        self.database = duckdb.connect()
        for name in TABLES:
            self.database.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )

    def select(self, query):
        return self.database.sql(query).to_arrow_table().to_pandas()

    def sql(self, name):
        return self.select(load_result_sql(name))

    @cached_property
    def rows(self):
        """Historical then new transactions, with ID, time, label, split, entity keys and preprocessed features."""
        history = (
            self.sql("joined_history")
            .merge(self.sql("time_split")[[ID, "split"]])
            .sort_values(ID)
        )
        raw = pd.concat(
            [history, self.sql("joined_feed").assign(split="new")], ignore_index=True
        )
        stats = self.sql("fit_numeric_state").set_index("feature").loc[NUMBERS]
        scaled = (
            raw[NUMBERS].fillna(stats.fill_value) - stats.mean_value
        ) / stats.scale_value
        encoded = (
            self.sql("category_cells")
            .fillna({"category": "missing"})
            .merge(self.sql("fit_vocabulary"), how="left")
        )
        codes = (
            encoded.pivot(index=[ID, "split"], columns="feature", values="code")
            .fillna(-1)
            .astype(int)
            .reset_index()
        )
        df = pd.concat(
            [raw[[ID, TIME, LABEL, "split"]].assign(is_new=raw.split == "new"), scaled],
            axis=1,
        ).copy()
        return df.merge(codes).merge(self.sql("keyed_rows")[[ID, "is_new", *KEYS]])

    @property
    def history(self):
        return self.rows[~self.rows.is_new]

    @property
    def feed(self):
        return self.rows[self.rows.is_new]

    @cached_property
    def tree_view(self):
        vocabulary = self.sql("fit_vocabulary").sort_values("code")
        ordinals = {}
        one_hot = {}
        for name in CODES:
            categories = vocabulary[vocabulary.feature == name].category
            if len(categories) > 10:
                ordinals[name] = self.rows[name]
            else:
                one_hot |= {
                    f"{name}_{category}": self.rows[name] == code
                    for code, category in enumerate(categories)
                }
        return pd.concat(
            [self.rows[NUMBERS], pd.DataFrame(ordinals | one_hot)], axis=1
        ).astype(float)

    @cached_property
    def margins(self):
        """Cumulative margin for each row after each boosting round."""

        def predict_tree(nodes, row):
            node = nodes[0]
            while node["feature"] is not None:
                node = nodes[
                    (
                        node["yes_node"]
                        if row.get(node["feature"], 0) < node["threshold"]
                        else node["no_node"]
                    )
                ]
            return node["leaf_value"]

        trees = self.database.execute(
            "SELECT nodes FROM saved_trees ORDER BY round_no"
        ).fetchall()
        return np.cumsum(
            [
                [predict_tree(nodes, row) for (nodes,) in trees]
                for row in self.tree_view.to_dict("records")
            ],
            axis=1,
        )

    @cached_property
    def tree_scored(self):
        return self.rows.assign(
            score=1
            / (1 + np.exp(-self.margins[:, self.settings("trees")["best_round"]]))
        )

    def settings(self, run_id):
        return json.loads(
            self.select(f"FROM saved_runs WHERE run_id = '{run_id}'").config_json[0]
        )

    def weights(self, run_id):
        weights_df = self.select(f"FROM saved_weights WHERE run_id = '{run_id}'")
        return {
            row.tensor: np.reshape(row.weights, (row.n_rows, row.n_cols))
            for row in weights_df.itertuples()
        }

    def graph(self, df, silent=()):
        return DenseGraph(
            df[NUMBERS], df[CODES], df[KEYS].to_numpy().tolist(), CODES, silent
        )

    @cached_property
    def parsed_lines(self):
        def parse_line(text):
            if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),){41}', text + ","):
                return {"status": "bad_shape"}
            fields = zip(IDENTITY_SCHEMA.names, next(csv.reader([text])))
            record = {name: value for name, value in fields if value not in NULL_TOKENS}
            if (
                not re.fullmatch("[0-9]+", record.get(ID, ""))
                or int(record[ID]) >= 2**63
            ):
                return {"status": "bad_key"}
            for name in [
                name
                for name in record
                if IDENTITY_SCHEMA[name].dataType.typeName() == "double"
            ]:
                try:
                    record[name] = (
                        float(record[name])
                        if set(record[name]) <= set("0123456789+-.eE ")
                        else math.nan
                    )
                except ValueError:
                    record[name] = math.nan
                if not math.isfinite(record[name]):
                    return {"status": "bad_number"}
            return record | {
                "status": "ok",
                ID: int(record[ID]),
                "filled_fields": len(record),
            }

        lines = self.select(
            "FROM identity_lines WHERE line_no > 1 AND line_text <> '' ORDER BY line_id"
        )
        return pd.DataFrame(
            [
                {"line_id": line.line_id} | parse_line(line.line_text)
                for line in lines.itertuples()
            ]
        )

    def ingest_identity_lines(self):
        return self.parsed_lines[
            ["line_id", "status", ID, *DISPLAY_COLUMNS, "filled_fields"]
        ]

    def ingest_undeclared_csv(self):
        def parse_number(text):
            match = re.fullmatch(
                r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
            )
            return float(text) if match and math.isfinite(float(text)) else None

        def profile_column(values):
            non_null = [text for text in values if text not in NULL_TOKENS]
            if None in map(parse_number, non_null):
                return "string", len(non_null), None
            is_integer = non_null and all(
                re.fullmatch(r" *[+-]?\d+ *", text) and abs(int(text)) < 2**63
                for text in non_null
            )
            return (
                "bigint" if is_integer else "double",
                len(non_null),
                max(map(parse_number, non_null), default=None),
            )

        transactions = self.database.sql("FROM txns").to_arrow_table().to_pydict()
        txn_columns = {
            name: [re.sub("^-?inf$", "", str(value)) for value in values]
            for name, values in transactions.items()
        }
        lines = self.parsed_lines.merge(
            self.select("SELECT line_id, line_text FROM identity_lines")
        )
        accepted_lines = lines.line_text[lines.status.isin(["ok", "bad_number"])]
        identity_columns = dict(
            zip(IDENTITY_SCHEMA.names, zip(*csv.reader(accepted_lines)))
        )
        records = []
        sources = ("transactions", txn_columns, 0), (
            "identities",
            identity_columns,
            len(lines) - len(accepted_lines),
        )
        for source, columns, n_quarantined in sources:
            for i, (name, values) in enumerate(columns.items()):
                data_type, *stats = profile_column(values)
                records.append(
                    (source, name, i, data_type, len(values), n_quarantined, *stats)
                )
        column_names = "source_name column_name column_no data_type row_count quarantined_rows filled_count max_value"
        return pd.DataFrame(records, columns=column_names.split())

    def merge_late_identities(self):
        existing = self.select("SELECT DISTINCT * FROM txn_identities")
        existing = existing.mask(existing.isin([np.inf, -np.inf]))
        existing = existing.assign(
            origin="kept", filled_fields=existing.notna().sum(axis=1)
        )
        updates = self.parsed_lines[self.parsed_lines[ID].isin(self.history[ID])]
        updates = updates.assign(
            origin=np.where(updates[ID].isin(existing[ID]), "replaced", "inserted")
        )
        merged = pd.concat([existing, updates]).drop_duplicates(ID, keep="last")
        return merged[[ID, "origin", "line_id", *DISPLAY_COLUMNS, "filled_fields"]]

    def select_features(self):
        return self.sql("joined_history")[[ID, LABEL, *NUMBERS, *CODES]]

    def screen_features(self):
        train_df = self.sql("joined_history").merge(
            self.sql("time_split").query("split == 'train'")[[ID]]
        )
        return compute_reference_screening(
            train_df.select_dtypes("number").drop(columns=[ID, TIME, LABEL])
        )

    def graph_feature_view(self):
        return self.history[[ID, "split", LABEL, *NUMBERS, *CODES]]

    def apply_preprocessor(self):
        return self.feed[[ID, TIME, LABEL, *NUMBERS, *CODES]]

    def preprocess_history(self):
        views = {
            "graph": self.history[NUMBERS + CODES],
            "tree": self.tree_view[~self.rows.is_new],
        }
        records = [
            (
                view,
                split,
                name,
                i,
                len(group),
                group[name].min(),
                group[name].max(),
                group[name].abs().mean(),
            )
            for view, view_df in views.items()
            for split, group in view_df.groupby(self.history.split)
            for i, name in enumerate(view_df.columns)
        ]
        column_names = "view_name split column_name column_no row_count min_value max_value mean_abs"
        return pd.DataFrame(records, columns=column_names.split())

    def exploration_report(self):
        joined = self.sql("joined_history")
        labels_by_card = self.history.groupby("card_id")[LABEL]
        stats = {
            "row_count": len(joined),
            "identity_rows": joined.has_identity.sum(),
            "fraud_rows": joined[LABEL].sum(),
            "fraud_pct": 100 * joined[LABEL].mean(),
            "null_cells": joined.isna().sum().sum(),
            "span_days": np.ptp(joined[TIME]) / 86400,
            "bin_count": self.sql("time_bins").time_bin.nunique(),
            "card_count": labels_by_card.ngroups,
            "median_per_card": labels_by_card.size().median(),
            "max_per_card": labels_by_card.size().max(),
            "mixed_cards": (labels_by_card.nunique() == 2).sum(),
        }
        return pd.DataFrame([stats])

    def drift_report(self):
        numeric_drift = self.sql("numeric_drift").assign(category="")
        measures = {
            "fraud_rate": (
                self.sql("target_drift").assign(feature=LABEL, category=""),
                "fraud_rate",
            ),
            "mean": (numeric_drift, "mean_value"),
            "median": (numeric_drift, "median_value"),
            "share": (self.sql("category_drift"), "share"),
        }
        series = pd.concat(
            df.assign(measure=name, value=df[column])
            for name, (df, column) in measures.items()
        )
        values = (
            series.dropna(subset="value")
            .sort_values("time_bin")
            .groupby(["measure", "feature", "category"])
            .value
        )
        summary = values.agg(
            bin_count="size",
            first_value="first",
            last_value="last",
            min_value="min",
            max_value="max",
        )
        return summary.reset_index()

    def transaction_nodes(self):
        df = self.history
        masks = {
            f"{split}_mask": df.split == split for split in ("train", "val", "test")
        }
        feature_summary = {
            "numeric_norm": np.linalg.norm(df[NUMBERS], axis=1),
            "codes": df[CODES].astype(str).agg(",".join, axis=1),
        }
        return pd.DataFrame(
            {
                ID: df[ID],
                "node_index": range(len(df)),
                LABEL: df[LABEL],
                **masks,
                **feature_summary,
            }
        )

    def build_graph(self):
        df = self.history
        counts = [
            ("node", "transaction", len(df)),
            *(("node", name, df[name].nunique()) for name in KEYS),
        ]
        counts += [
            ("edge", f"linked_{direction}_{name}", len(df))
            for direction in ("to", "from")
            for name in KEYS
        ]
        counts += [
            ("mask", split, size) for split, size in df.split.value_counts().items()
        ]
        return pd.DataFrame(counts, columns=["kind", "name", "item_count"]).assign(
            violations=0
        )

    def _real_links(self, entity_types):
        edges = self.history.melt([ID], entity_types, "entity_type", "entity_key")
        return edges[
            ~edges.entity_key.isin(
                ["missing_device", "missing_network", "missing_locality"]
            )
        ]

    def entity_history_features(self):
        amounts_df = self.sql("joined_history")[[ID, "transaction_amt"]]
        edges = (
            self._real_links(KEYS)
            .merge(self.history[[ID, TIME, "card_id"]])
            .merge(amounts_df)
        )
        records = []
        for (entity_type, _), group in edges.groupby(["entity_type", "entity_key"]):
            times, cards, amounts = (
                group[name].to_numpy() for name in (TIME, "card_id", "transaction_amt")
            )
            for transaction_id, time in zip(group[ID], times):
                past_mask, day_mask, week_mask = (
                    (times < time) & (times >= time - lookback)
                    for lookback in (np.inf, 86_400, 604_800)
                )
                seconds_since_last = (
                    time - times[past_mask].max() if past_mask.any() else None
                )
                means = (
                    pd.Series(amounts[mask]).mean() for mask in (past_mask, week_mask)
                )
                stats = (
                    past_mask.sum(),
                    len(set(cards[past_mask])),
                    seconds_since_last,
                    day_mask.sum(),
                    week_mask.sum(),
                )
                records.append((transaction_id, entity_type, *stats, *means))
        column_names = (
            "entity_type past_rows past_cards seconds_since_last day_rows week_rows "
        )
        column_names += "past_mean_amount week_mean_amount"
        return pd.DataFrame(records, columns=[ID, *column_names.split()])

    def linked_transaction_groups(self):
        edges = self._real_links(KEYS[:3])
        component_by_id = components(
            zip(
                edges[ID],
                edges.groupby(["entity_type", "entity_key"])[ID].transform("min"),
            )
        )
        df = self.history.assign(group_id=self.history[ID].map(component_by_id))
        aggs = dict(
            group_size=(ID, "size"),
            group_cards=("card_id", "nunique"),
            group_fraud_rows=(LABEL, "sum"),
        )
        return df[[ID, "group_id"]].merge(
            df.groupby("group_id").agg(**aggs).reset_index()
        )

    def propagate_fraud_risk(self):
        df = self.history.set_index(ID)
        edges = self._real_links(KEYS)
        train_mask = df.split == "train"
        risk = df[LABEL].where(train_mask, df[LABEL][train_mask].mean())
        for _ in range(10):
            entity_risk = (
                edges[ID]
                .map(risk)
                .groupby([edges.entity_type, edges.entity_key])
                .transform("mean")
            )
            risk = risk.where(train_mask, entity_risk.groupby(edges[ID]).mean())
        return df.assign(risk=risk)[~train_mask].reset_index()[[ID, "split", "risk"]]

    def evaluate_trees(self):
        test_df = self.tree_scored.query("split == 'test'")
        return pd.DataFrame([quality(test_df[LABEL], test_df.score)])

    def infer_trees(self):
        return self.tree_scored.query("is_new")[[ID, "score"]]

    def stream_tree_scores(self):
        return self.tree_scored.query("is_new")[[ID, TIME, "score"]].eval(
            "flagged = score > 0.5"
        )

    def refit_regularised_trees(self):
        features = self.tree_view[self.rows.split == "train"]
        labels = self.rows.query("split == 'train'")[LABEL].to_numpy()
        base_margin = math.log(labels.mean() / (1 - labels.mean()))
        margins = np.full(len(labels), base_margin)
        records = []

        def refit_subtree(nodes, node_id, mask, probs):
            """Refit and prune a subtree; return (node ID, row mask, weight, gain, leaf value) per remaining node."""

            def sum_grad_hess(row_mask):
                return (probs - labels)[row_mask].sum(), (probs * (1 - probs))[
                    row_mask
                ].sum()

            node, (g, h) = nodes[node_id], sum_grad_hess(mask)
            as_leaf = [(node_id, mask, h, None, -0.05 * g / (h + 1))]
            if node["feature"] is None:
                return as_leaf
            below_threshold = np.asarray(
                features.get(node["feature"], 0) < node["threshold"]
            )
            left_mask = mask & below_threshold
            right_mask = mask & ~below_threshold
            if min(sum_grad_hess(left_mask)[1], sum_grad_hess(right_mask)[1]) < 1:
                return as_leaf
            gain = sum(
                grad**2 / (hess + 1)
                for grad, hess in (sum_grad_hess(left_mask), sum_grad_hess(right_mask))
            ) - g**2 / (h + 1)
            descendants = refit_subtree(
                nodes, node["yes_node"], left_mask, probs
            ) + refit_subtree(nodes, node["no_node"], right_mask, probs)
            return (
                as_leaf
                if len(descendants) == 2 and gain < 0.1
                else [(node_id, mask, h, gain, None), *descendants]
            )

        trees_sql = f"FROM saved_trees WHERE round_no <= {self.settings('trees')['best_round']} ORDER BY round_no"
        for round_no, nodes in self.database.execute(
            f"SELECT round_no, nodes {trees_sql}"
        ).fetchall():
            probs, offset = 1 / (1 + np.exp(-margins)), 0 if records else base_margin
            for node_id, mask, weight, gain, leaf_value in refit_subtree(
                nodes, 0, np.ones(len(labels), bool), probs
            ):
                margins[mask] += leaf_value or 0
                records.append(
                    (
                        round_no,
                        node_id,
                        mask.sum(),
                        weight,
                        gain,
                        None if leaf_value is None else leaf_value + offset,
                    )
                )
        return pd.DataFrame(
            records,
            columns="round_no node_no row_count node_weight gain leaf_value".split(),
        )

    def tree_round_auc(self):
        records = []
        best_round = None
        rounds_since_best = 0
        for round_no, margins in enumerate(self.margins.T):
            aucs = [
                auc(
                    self.rows[LABEL][self.rows.split == s],
                    margins[self.rows.split == s],
                )
                for s in ("train", "val")
            ]
            records.append((round_no, *aucs, rounds_since_best < 50))
            if rounds_since_best < 50:
                best_round, rounds_since_best = (
                    (round_no, 0)
                    if best_round is None or aucs[1] > records[best_round][2]
                    else (best_round, rounds_since_best + 1)
                )
        df = pd.DataFrame(
            records, columns=["round_no", "train_auc", "val_auc", "reached"]
        )
        return df.assign(is_best=df.round_no == best_round)

    def _node_states(self, run_id, conv_type, num_layers, **extra_weights):
        graph = self.graph(self.history)
        nodes = [("transaction", str(txn_id)) for txn_id in self.history[ID]] + [
            (KEYS[i], key) for i, key in graph.entities
        ]
        vectors = graph.vectors(
            self.weights(run_id) | extra_weights, conv_type, num_layers
        )
        records = [
            (*node, dim, value)
            for node, vector in zip(nodes, vectors)
            for dim, value in enumerate(vector)
        ]
        return pd.DataFrame(records, columns=["node_type", "node_key", "dim", "state"])

    def encode_transactions(self):
        nodes = self._node_states("sage_small", "SAGE", 0).query(
            "node_type == 'transaction'"
        )
        return nodes.assign(**{ID: nodes.node_key.astype(int)})[[ID, "dim", "state"]]

    def encode_entities(self):
        nodes = self._node_states("sage_small", "SAGE", 0).query(
            "node_type != 'transaction'"
        )
        return nodes.rename(
            columns={"node_type": "entity_type", "node_key": "entity_key"}
        )

    def stack_node_features(self):
        nodes = self._node_states("sage_small", "SAGE", 0)
        indexed = nodes.assign(
            node_id=nodes.index // 16,
            node_type=nodes.node_type.map(["transaction", *KEYS].index),
        )
        return indexed[["node_id", "node_type", "dim", "state"]]

    def sage_layer(self):
        return self._node_states("sage_small", "SAGE", 1)

    def attention_layer(self):
        return self._node_states("attention_small", "GAT", 1)

    def relational_layer(self):
        return self._node_states("relational_small", "RGCN", 1)

    def typed_attention_layer(self):
        saved_weights = self.weights("attention_small")
        relation_weights = {}
        for relation in range(8):
            head_mapping = {f"head{i}": f"head{(i + relation) % 4}" for i in range(4)}
            for name in (*head_mapping, "att_src", "att_dst", "bias"):
                source_name = f"layer{relation // 4}.{head_mapping.get(name, name)}"
                relation_weights[f"layer0.relation{relation}.{name}"] = saved_weights[
                    source_name
                ]
        return self._node_states("attention_small", "TYPED_GAT", 1, **relation_weights)

    def _two_mean_layers(self):
        """Return the `sage_small` weights, initial node embeddings, adjacency matrix and GraphSAGE layer function."""
        graph = self.graph(self.history)
        weights = self.weights("sage_small")
        embeddings = graph.encode(weights)
        adjacency = np.zeros((len(graph.heard),) * 2)
        for node, in_edges in enumerate(graph.heard):
            adjacency[node, [source for source, _ in in_edges]] = 1

        def apply_layer(layer_idx, weights, node_state, neighbor_mean):
            self_weight, neighbor_weight, bias = (
                weights[f"layer{layer_idx}.{name}"]
                for name in ("self", "neighbor", "bias")
            )
            return node_state @ self_weight.T + neighbor_mean @ neighbor_weight.T + bias

        return weights, embeddings, adjacency, apply_layer

    def temporal_graph_backtest(self):
        weights, embeddings, adjacency, apply_layer = self._two_mean_layers()
        times = self.history[TIME].to_numpy()
        edge_counts = []
        margins = []
        for node, time in enumerate(times):
            neighborhood = [node, *np.flatnonzero(adjacency[node])]
            as_of_adj = (
                adjacency[neighborhood]
                * np.r_[times <= time, np.ones(len(embeddings) - len(times))]
            )
            hidden = np.maximum(
                apply_layer(
                    0,
                    weights,
                    embeddings[neighborhood],
                    as_of_adj @ embeddings / as_of_adj.sum(1, keepdims=True),
                ),
                0,
            )
            last_hidden = apply_layer(1, weights, hidden[0], hidden[1:].mean(0))
            logits = last_hidden @ weights["output.weight"].T + weights["output.bias"]
            edge_counts.append(int(as_of_adj[1:].sum()))
            margins.append(np.diff(logits).item())
        full_scores = self.graph(self.history).scores(weights, "SAGE", 2)
        scores = {
            "visible_edges": edge_counts,
            "as_of_score": 1 / (1 + np.exp(-np.array(margins))),
            "full_score": full_scores,
        }
        return self.history[[ID, "split", LABEL]].assign(**scores)

    def resume_sage_training(self):
        weights, embeddings, adjacency, apply_layer = self._two_mean_layers()
        norm_adj = adjacency / adjacency.sum(1, keepdims=True)
        labels = self.history[LABEL].to_numpy().astype(int)
        train_idx, val_idx = (
            np.flatnonzero(self.history.split == split) for split in ("train", "val")
        )
        class_weights = 1 / np.bincount(labels[train_idx])[labels]

        def forward():
            hidden = np.maximum(
                apply_layer(0, weights, embeddings, norm_adj @ embeddings), 0
            )
            last_hidden = apply_layer(1, weights, hidden, norm_adj @ hidden)
            exp_logits = np.exp(
                last_hidden @ weights["output.weight"].T + weights["output.bias"]
            )
            return hidden, last_hidden, exp_logits / exp_logits.sum(1, keepdims=True)

        def compute_loss(probs, indices):
            return np.average(
                -np.log(probs[indices, labels[indices]]), weights=class_weights[indices]
            )

        records, moments = [], {}
        for step in range(1, 6):
            hidden, last_hidden, probs = forward()
            delta = np.zeros_like(probs)
            delta[train_idx] = (
                (probs[train_idx] - np.eye(2)[labels[train_idx]])
                * class_weights[train_idx, None]
                / 2
            )
            grads = {
                "output.weight": delta.T @ last_hidden,
                "output.bias": delta.sum(0),
            }
            delta = delta @ weights["output.weight"]
            for name, inputs in (("layer1", hidden), ("layer0", embeddings)):
                grads[f"{name}.self"], grads[f"{name}.neighbor"] = (
                    delta.T @ inputs,
                    delta.T @ norm_adj @ inputs,
                )
                grads[f"{name}.bias"] = delta.sum(0)
                delta = (
                    delta @ weights[f"{name}.self"]
                    + norm_adj.T @ delta @ weights[f"{name}.neighbor"]
                )
                delta *= inputs > 0
            for name, grad in grads.items():
                exp_avg, exp_avg_sq = moments.get(name, (0, 0))
                exp_avg, exp_avg_sq = moments[name] = (
                    0.9 * exp_avg + 0.1 * grad,
                    0.999 * exp_avg_sq + 0.001 * grad**2,
                )
                adam_update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )
                weights[name] = weights[name] - 0.001 * adam_update
            grad_norm = math.hypot(*map(np.linalg.norm, grads.values()))
            new_probs = forward()[2]
            records.append(
                (
                    step - 1,
                    compute_loss(probs, train_idx),
                    grad_norm,
                    compute_loss(new_probs, val_idx),
                    auc(labels[val_idx], new_probs[val_idx, 1]),
                )
            )
        return pd.DataFrame(
            records,
            columns=["epoch", "train_loss", "gradient_norm", "val_loss", "val_auc"],
        )

    def gnn_score(self):
        negative_logit, positive_logit = (
            self.graph(self.history).logits(self.weights("sage_wide"), "SAGE", 3).T
        )
        score = 1 / (1 + np.exp(negative_logit - positive_logit))
        return self.history[[ID, "split"]].assign(
            logit_clear=negative_logit,
            logit_fraud=positive_logit,
            score=score,
            flagged=score > 0.5,
        )

    def evaluate_gnn(self):
        test_mask = self.history.split == "test"
        metrics = quality(
            self.history[LABEL][test_mask], self.gnn_score().score[test_mask].round(9)
        )
        return pd.DataFrame(
            [
                {"run_id": "sage_wide", "model_type": "homo", "conv_type": "SAGE"}
                | metrics
            ]
        )

    def compare_saved_runs(self):
        graph, records = self.graph(self.history), []
        for run in (
            self.sql("run_registry")
            .query("status == 'ready' and model_type != 'trees'")
            .itertuples()
        ):
            scores = graph.scores(
                self.weights(run.run_id), run.conv_type, int(run.num_layers)
            ).round(9)
            for split in ("val", "test"):
                split_mask = self.history.split == split
                summary = {
                    "run_id": run.run_id,
                    "split": split,
                    "conv_type": run.conv_type,
                    "mean_score": scores[split_mask].mean(),
                }
                records.append(
                    summary
                    | quality(self.history[LABEL][split_mask], scores[split_mask])
                )
        return pd.DataFrame(records)[
            "run_id split conv_type row_count tp fp fn tn mean_score auc average_precision".split()
        ]

    def infer_gnn_features_only(self):
        return self.feed[[ID]].assign(
            score=self.graph(self.feed).scores(self.weights("sage_wide"), "SAGE", 0)
        )

    def infer_gnn_with_graph(self):
        scores = self.graph(self.rows).scores(self.weights("sage_wide"), "SAGE", 3)
        known_entities = sum(self.feed[name].isin(self.history[name]) for name in KEYS)
        return self.feed[[ID]].assign(
            known_entities=known_entities, score=scores[self.rows.is_new]
        )

    def stream_gnn_scores(self):
        graph = self.graph(self.rows, silent=set(np.flatnonzero(self.rows.is_new)))
        return self.feed[[ID]].assign(
            score=graph.scores(self.weights("sage_wide"), "SAGE", 3)[self.rows.is_new]
        )
