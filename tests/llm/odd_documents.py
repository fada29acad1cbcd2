"""Edge-case documents and shared test helpers. All texts are synthetic."""

from pyspark.sql import functions as F

from txnrisk.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SENTENCE = (
    "The quick brown fox jumps over the lazy dog and runs far away from the old farm."
)
LONG_TEXT = " ".join(f"word{i * i % 5003}" for i in range(70_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, SENTENCE),
    (6, SENTENCE),
    (7, SENTENCE.upper()),
    (7, "The same id again, with another text."),
    (None, SENTENCE),
    (None, "A document that nobody numbered."),
    (
        -8,
        "Ünï\N{NO-BREAK SPACE}ÇÖDÉ 漢字 \U0001f600\x00nul\x1cfs\x85nel it's <|endoftext|> ٣٤",
    ),
    (2**62, LONG_TEXT),
    (10, "x" * 5000),
    (11, "ha " * 3000),
]


def create_documents_df(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with operators' output and temporary columns."""
    conflicting_names = [
        *names,
        *"_result __RESULT _keep _identity _copy _spans _length row first a.b".split(),
    ]
    return docs.withColumns(dict.fromkeys(conflicting_names, F.lit("mine")))


def sort_rows(rows):
    """Return rows as tuples, sorted deterministically by content."""
    return sorted(map(tuple, rows), key=repr)
