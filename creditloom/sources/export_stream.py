"""Decoding a JSON export of any size as it streams by, as it runs inside tasks.

Which list holds the records, which fields feed the standard ones and whether the document is valid at
all are known only at its end. So the records of every top-level list are passed on as they come, and
the verdict at the end says which of them count.
"""

import codecs
import json
import re
from collections.abc import Iterator
from itertools import islice

from creditloom.sources.export_decoder import (
    MALFORMED,
    LocatedRecords,
    extract_column,
    collect_field_names,
    locate_records_in_root,
    strict_decoder,
)
from creditloom.sources.field_names import (
    ALIASES,
    DETAIL_KEYS,
    RECOGNISED_NAMES,
    resolve_source_fields,
)

_RECORDS_PER_BATCH = 2000
# A value that ends or fails this close to the end of the text so far may just be incomplete.
_MARGIN = 16
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_RECOGNISED_KEYS = {name.lower() for name in (*RECOGNISED_NAMES, *DETAIL_KEYS.values())}


class _ChunkedJsonReader:
    """JSON text that arrives in chunks, of which only the value being read is held."""

    def __init__(self, chunks: Iterator[bytes], longest_value: int):
        self._chunks = codecs.iterdecode(chunks, "utf-8")
        self._decode = strict_decoder().raw_decode
        self._longest_value = longest_value
        self._text = ""
        self._at = 0
        self._is_whole = False

    def _read_on(self) -> None:
        """At least double the text that is still to be read."""
        rest, more = self._text[self._at :], ""
        while len(more) <= len(rest) and not self._is_whole:
            chunk = next(self._chunks, "")
            more, self._is_whole = more + chunk, not chunk
        self._text, self._at = rest + more, 0

    def peek(self) -> str:
        """The next character that is no white space, or nothing at the end."""
        while (start := _WHITESPACE.match(self._text, self._at).end()) == len(
            self._text
        ) and not self._is_whole:
            self._at = start
            self._read_on()
        self._at = start
        return self._text[start : start + 1]

    def take(self, *expected: str) -> str:
        if (found := self.peek()) not in expected:
            raise ValueError(f"unexpected {found!r}")
        self._at += len(found)
        return found

    def members(self) -> Iterator[str | None]:
        """Stop before each value of the list or object that starts here, yielding its key if it has one."""
        closer = {"[": "]", "{": "}"}[self.take("[", "{")]
        separator = self.take(closer) if self.peek() == closer else ","
        while separator == ",":
            key = None
            if closer == "}":
                key = self.value() if self.peek() == '"' else self.take('"')
                self.take(":")
            yield key
            separator = self.take(",", closer)

    def value(self) -> object:
        """The next value. Of a very long list or object, only what can feed a standard field is kept."""
        opener = self.peek()
        while True:
            safe_end = len(self._text) - (0 if self._is_whole else _MARGIN)
            try:
                value, end = self._decode(self._text, self._at)
                if end <= safe_end:
                    self._at = end
                    return value
            except json.JSONDecodeError as error:
                if self._is_whole or (
                    error.pos < safe_end
                    and not error.msg.startswith("Unterminated string")
                ):
                    raise
            if (
                opener in ("[", "{")
                and len(self._text) - self._at > self._longest_value
            ):
                kept = {
                    key: _keep_if_recognised(key, self.value())
                    for key in self.members()
                }
                return kept if opener == "{" else []
            self._read_on()


def _keep_if_recognised(key: str | None, value: object) -> object:
    return value if key and key.lower() in _RECOGNISED_KEYS else None


class RecordList:
    """What is known so far of one list. A standard field has had its present source since record `since`."""

    def __init__(self, number: int):
        self.number = number
        self.count = 0
        self.fields: dict[str, None] = {}
        self.sources = resolve_source_fields([])
        self.since = dict.fromkeys(ALIASES, 1)

    def add(self, records: list[dict]) -> dict:
        """Count more records, and return their columns. No earlier record had a source that is new now."""
        first, self.count = self.count + 1, self.count + len(records)
        self.fields |= collect_field_names(records)
        earlier, self.sources = self.sources, resolve_source_fields(list(self.fields))
        self.since |= {
            target: first
            for target in ALIASES
            if self.sources[target] != earlier[target]
        }
        columns = {
            target: list(extract_column(records, source))
            for target, source in self.sources.items()
        }
        return {
            "list_no": [self.number] * len(records),
            "record_no": range(first, self.count + 1),
            **columns,
        }


class StreamedExport:
    """Iterate for the columns of all records. Afterwards `located` has the shape and `chosen` the list that counts."""

    def __init__(self, chunks: Iterator[bytes], longest_value: int = 2**20):
        self._reader = _ChunkedJsonReader(chunks, longest_value)
        self._lists: dict[str | None, RecordList] = {}
        self._begun = 0
        self.located: LocatedRecords = MALFORMED
        self.chosen = RecordList(0)

    def __iter__(self) -> Iterator[dict]:
        try:
            root = yield from self._root()
            self._reader.take("")
        except (ValueError, RecursionError):
            return
        self.located = locate_records_in_root(root)
        if self.located.shape == "single":
            yield self.chosen.add(self.located.records)
        elif self.located.shape != "unsupported":
            self.chosen = self._lists[self.located.list_key]

    def _root(self) -> Iterator[dict]:
        """Pass on the records of all top-level lists, and return the document with those lists emptied."""
        if self._reader.peek() != "{":
            return (yield from self._member(None))
        root = {}
        for key in self._reader.members():
            root[key] = yield from self._member(key)
        return root

    def _member(self, key: str | None) -> Iterator[dict]:
        if self._reader.peek() != "[":
            return _keep_if_recognised(key, self._reader.value())
        self._begun += 1
        records = self._lists[key] = RecordList(self._begun)
        elements = (self._reader.value() for _ in self._reader.members())
        while some := list(islice(elements, _RECORDS_PER_BATCH)):
            yield records.add(
                [element for element in some if isinstance(element, dict)]
            )
        return []
