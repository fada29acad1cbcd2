"""String lookup in a fixed vocabulary as a SQL expression, with no join, broadcast or extra Spark job.

Spark scans literal arrays and maps linearly, which is too slow for thousands of entries. Large vocabularies are hashed
into small buckets with CRC-32, which is identical in Python and Spark, so each row only scans one bucket.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from txnrisk.functions.values import string_array_sql

# Vocabularies up to this size use a linear scan instead of hash buckets.
MAX_LINEAR_SCAN_SIZE = 256

_STRINGS_PER_BUCKET = 8


def index_of_sql(vocabulary: Sequence[str], expr: str) -> str:
    """Return SQL for the zero-based index of `expr` in `vocabulary`, whose entries must be distinct.

    The index is -1 if the value is not found, and null if the value is null.
    """
    if len(vocabulary) <= MAX_LINEAR_SCAN_SIZE:
        return f"int(array_position({string_array_sql(vocabulary)}, {expr}) - 1)"
    buckets: list[list[int]] = [
        [] for _ in range(len(vocabulary) // _STRINGS_PER_BUCKET + 1)
    ]
    for i, entry in enumerate(vocabulary):
        buckets[zlib.crc32(entry.encode()) % len(buckets)].append(i)
    entries_sql = _nested_array_sql(
        [[vocabulary[i] for i in bucket] for bucket in buckets], "string"
    )
    # `array_position` is one-based and returns 0 when the value is not found, which selects the leading -1.
    indices_sql = _nested_array_sql([[-1, *bucket] for bucket in buckets], "int")
    bucket_sql = f"int(crc32(binary({expr})) % {len(buckets)})"
    return f"{indices_sql}[{bucket_sql}][int(array_position({entries_sql}[{bucket_sql}], {expr}))]"


def _nested_array_sql(lists: Sequence[Sequence[str | int]], element_type: str) -> str:
    """Return SQL for a nested array. The data is one parser token at any size, and the optimizer constant-folds it."""
    json_hex = (
        json.dumps(lists, ensure_ascii=False, separators=(",", ":")).encode().hex()
    )
    return f"from_json(string(X'{json_hex}'), 'array<array<{element_type}>>', map('mode', 'FAILFAST'))"
