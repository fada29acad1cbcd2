"""Generate a small copy of the source tables with injected edge cases. All injected values are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    None,
    "",
    "nan",
    "missing",
    "NA",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "ü",
    "\U0001f600",
    "￠",
]
EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), 0.5, -12345678.0]
EDGE_CASE_SCORE_STRINGS = [
    None,
    "",
    ".5",
    "5.",
    "1e400",
    "+1E-2",
    "0x1p-1",
    "0.5d",
    "\t0.3",
    "-0.2",
    "1.7",
    "٠.٥",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)

    def read_table(name: str) -> pa.Table:
        return pq.read_table(source_dir / f"{name}.parquet")

    def inject_values(table: pa.Table, fraction: float, **choices: list) -> pa.Table:
        """Sample a fraction of the rows and overwrite each named column in them with values drawn from `choices`."""
        mask = rng.random(len(table)) < fraction
        for name, values in choices.items():
            new_values = [
                values[rng.integers(len(values))] if selected else original
                for selected, original in zip(mask, table[name].to_pylist())
            ]
            table = table.set_column(
                table.column_names.index(name),
                name,
                pa.array(new_values, table[name].type),
            )
        return table

    def deduplicate(table: pa.Table, *key_cols: str) -> pa.Table:
        return table.filter(~table.select(key_cols).to_pandas().duplicated().to_numpy())

    def write_table(name: str, table: pa.Table, add_duplicates: bool = False) -> None:
        """Write the rows in random order; with `add_duplicates`, about a third are duplicates of a single row."""
        indices = np.arange(len(table))
        if add_duplicates:
            indices = np.concatenate(
                [
                    indices,
                    rng.choice(indices, len(indices) // 10),
                    np.full(len(indices) // 2, 3),
                ]
            )
        pq.write_table(
            table.take(rng.permutation(indices)), target_dir / f"{name}.parquet"
        )

    history_ids = read_table("txns")["transaction_id"].to_pylist()
    for name in ("txns", "new_txns"):
        table = deduplicate(read_table(name), "transaction_id")
        hot_timestamp = int(np.quantile(table["transaction_dt"], 0.88))
        table = inject_values(table, 0.3, transaction_dt=[hot_timestamp])
        table = inject_values(
            table,
            0.33,
            card1=[7],
            addr1=[None],
            card2=[1.0],
            card5=[2.5],
            card6=["debit"],
            d1=[None],
        )
        table = inject_values(
            table,
            0.03,
            transaction_amt=EDGE_CASE_NUMBERS,
            c1=EDGE_CASE_NUMBERS[:5],
            addr2=EDGE_CASE_NUMBERS,
            d1=EDGE_CASE_NUMBERS,
        )
        table = inject_values(
            table,
            0.05,
            m1=EDGE_CASE_STRINGS,
            m6=EDGE_CASE_STRINGS[:4],
            card6=EDGE_CASE_STRINGS,
            product_cd=[None, "a"],
        )
        table = inject_values(table, 1.0, v3=[None], v4=[0.1])
        if name == "new_txns":
            ids = [history_ids[5], *table["transaction_id"].to_pylist()[1:]]
            table = table.set_column(0, "transaction_id", pa.array(ids))
        write_table(name, table, add_duplicates=name == "new_txns")

    for name in ("txn_identities", "new_identities"):
        table = deduplicate(read_table(name), "transaction_id")
        table = inject_values(
            table,
            0.1,
            device_info=EDGE_CASE_STRINGS,
            id_31=EDGE_CASE_STRINGS,
            id_14=EDGE_CASE_NUMBERS,
            id_19=EDGE_CASE_NUMBERS,
        )
        write_table(name, table, add_duplicates=True)

    scores = deduplicate(read_table("eval_scores"), "transaction_id", "model_name")
    write_table(
        "eval_scores",
        inject_values(scores, 0.3, score=[0.0, 0.5, 1.0, *EDGE_CASE_NUMBERS[:3]]),
        add_duplicates=True,
    )
    scores = deduplicate(read_table("review_scores"), "transaction_id", "model_name")
    write_table(
        "review_scores",
        inject_values(scores, 0.15, score_text=EDGE_CASE_SCORE_STRINGS),
        add_duplicates=True,
    )

    def format_line(key: object, id_02: str = "", device_info: str = "") -> str:
        return f"{key},,{id_02}" + "," * 38 + device_info

    known_id = history_ids[3]
    edge_case_lines = [
        *(
            format_line(known_id, number)
            for number in (" 1e3 ", '"7."', "1f", "inf", "1e999", " ", '"NA"')
        ),
        *(
            format_line(history_ids[9], "", text)
            for text in ('"a ""b"", c"', 'a"b', '"a"b', '"open', '""', " NA", "a,b")
        ),
        *(
            format_line(key)
            for key in (
                f"+{known_id}",
                f" {known_id}",
                f'"{known_id}"',
                "9" * 19,
                "",
                "١٢",
                "0012",
            )
        ),
        None,
        "",
    ]
    lines = read_table("identity_lines")
    extra_rows = [
        (10_000 + i, "odd.csv", i + 2, text) for i, text in enumerate(edge_case_lines)
    ]
    extra_rows = pa.Table.from_pylist(
        [dict(zip(lines.column_names, row)) for row in extra_rows], lines.schema
    )
    write_table("identity_lines", pa.concat_tables([lines, extra_rows]))

    for name in ("saved_trees", "saved_runs", "saved_weights"):
        write_table(name, read_table(name))
