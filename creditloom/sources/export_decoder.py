"""Executor-side decoding of a single JSON export.

Exports have no fixed schema: each has its own shape and field names, key order matters, and
numbers must keep their original text. Doing this with `from_json` takes four passes over the document
and four in-memory copies, and was measured to be over four times slower than this single pass.
"""

import json
from collections.abc import Iterable
from itertools import chain, repeat
from typing import NamedTuple

import pyarrow as pa

# Top-level keys expected to contain the record list, in priority order.
LIST_KEYS = ("transactions", "data")


class LocatedRecords(NamedTuple):
    """A document's shape, the key of its record list (if any), and the extracted records."""

    shape: str
    list_key: str | None
    records: list[dict]


MALFORMED = LocatedRecords("malformed", None, [])


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def strict_decoder() -> json.JSONDecoder:
    """Return a JSON decoder that preserves numbers as strings and rejects NaN and Infinity."""
    return json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    )


def locate_records(body: bytes | None) -> LocatedRecords:
    """Parse a document and find its records."""
    try:
        return locate_records_in_root(strict_decoder().decode((body or b"").decode()))
    except (ValueError, RecursionError):
        return MALFORMED


def locate_records_in_root(root: object) -> LocatedRecords:
    shape, key, elements = "list", None, root
    if isinstance(root, dict):
        candidate_keys = chain(
            LIST_KEYS, (name for name, value in root.items() if isinstance(value, list))
        )
        key = next((name for name in candidate_keys if name in root), None)
        if key is None:
            return LocatedRecords("single", None, [root])
        shape, elements = key if key in LIST_KEYS else "first_list", root[key]
    if not isinstance(elements, list):
        return LocatedRecords("unsupported", None, [])
    return LocatedRecords(
        shape, key, [element for element in elements if isinstance(element, dict)]
    )


def as_text(value: object) -> str | None:
    """Return the text of a string, number (already decoded as a string) or boolean, otherwise None."""
    if isinstance(value, str):
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        return value if value.isascii() else value.encode(errors="replace").decode()
    return json.dumps(value) if isinstance(value, bool) else None


def to_string_array(values: list) -> pa.Array:
    """Build an Arrow string array in bulk, falling back to per-value conversion if Arrow rejects any value."""
    try:
        return pa.array(values, pa.string())
    except (pa.ArrowException, UnicodeError):
        return pa.array(map(as_text, values), pa.string())


def collect_field_names(records: list[dict]) -> dict[str, None]:
    """Return the distinct field names in order of first appearance."""
    return dict.fromkeys(chain.from_iterable(records))


def extract_column(
    records: list[dict], source: str | None, default: str | None = None
) -> Iterable:
    """Extract a top-level or nested (`field.key`) value from each record, using `default` if `source` is None."""
    if source is None:
        return repeat(default, len(records))
    field, _, key = source.partition(".")
    values = map(dict.get, records, repeat(field))
    return (
        (value.get(key) if type(value) is dict else None for value in values)
        if key
        else values
    )


def build_record_batch(
    columns: dict[str, pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch matching `schema`, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )
