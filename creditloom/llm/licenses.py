"""Detect license notices and SPDX tags in full texts with a single Aho-Corasick pass over their words."""

import math
import re
from collections import defaultdict
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.license_expressions import (
    TERMS_BY_FAMILY,
    LicenseInfo,
    LicenseTerms,
    evaluate,
)
from creditloom.llm.tasks import with_text_columns
from creditloom.llm.words import NOT_ALPHANUMERIC, Words

# Maps each notice phrase, normalised to lowercase words, to its license family.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = BASE_PHRASES | {
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "business source license": "busl",
    "server side public license": "sspl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

# Confidence that a text declares its license, given a single match of each kind.
_PHRASE_CONFIDENCE = 0.8
_MALFORMED_TAG_CONFIDENCE = 0.5

# Matches from the tag's last word through its expression, which stops at the end of the line or comment.
_TAGGED_EXPRESSION = re.compile(
    rb"(?i)identifier[\"']?[ \t]*:?[ \t]*[\"']?((?:[() \t]|[a-z0-9][a-z0-9.:+-]*)*)"
)

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "expression": pa.string()}
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _find_phrase_positions(words: Words) -> dict[int, list[tuple[int, str]]]:
    """Return (start word index, phrase) for every phrase or tag match, grouped by row.

    Word indices are relative to the whole slice. Rows with no matches are omitted.
    """
    matches_by_row = defaultdict(list)
    for end_byte, phrase in _build_automaton().iter(
        " " + str(words.data.data, "latin-1")
    ):
        end_word = int(np.searchsorted(words.offsets, end_byte))
        start_word = end_word - phrase.count(" ") - 1
        row = int(np.searchsorted(words.firsts, start_word, "right")) - 1
        if end_word <= words.firsts[row + 1]:
            matches_by_row[row].append((start_word, phrase))
    return matches_by_row


def _extract_spdx_expressions(
    text: pa.Buffer, tag_starts: list[int], words: Words
) -> dict[int, str]:
    """Map each SPDX tag's start word index to its expression. An expression never extends into the next tag."""
    end_offsets = [*words.places[tag_starts[1:]], len(text)]
    return {
        tag_start: bytes(
            _TAGGED_EXPRESSION.search(text, words.places[tag_start], end_offset)[1]
        )
        .decode()
        .strip(" \t.")
        for tag_start, end_offset in zip(tag_starts, end_offsets, strict=False)
    }


def _classify_notice(phrase: str, expression: str | None) -> tuple[LicenseInfo, float]:
    if expression is None:
        return (
            LicenseInfo(frozenset([PHRASES[phrase]]), TERMS_BY_FAMILY[PHRASES[phrase]]),
            _PHRASE_CONFIDENCE,
        )
    try:
        return evaluate(expression), 1.0
    except ValueError:
        return (
            LicenseInfo(frozenset(["unknown"]), LicenseTerms.UNKNOWN),
            _MALFORMED_TAG_CONFIDENCE,
        )


def _summarize_notices(notices: list[tuple[int, str, str | None]]) -> dict:
    classifications = [
        _classify_notice(*notice_key)
        for notice_key in dict.fromkeys(notice[1:] for notice in notices)
    ]
    # "All rights reserved" often appears alongside a license, in which case the license takes precedence.
    terms = max(
        (info.terms for info, _ in classifications),
        key=lambda t: (t != LicenseTerms.RESERVED, t),
        default=None,
    )
    return {
        "notices": notices,
        "labels": sorted(
            {family for info, _ in classifications for family in info.families}
        ),
        "terms": None if terms is None else terms.name.lower(),
        "score": 1.0 - math.prod(1 - confidence for _, confidence in classifications),
    }


def _scan_licenses(texts: pa.Array) -> dict:
    words = Words.split(texts, NOT_ALPHANUMERIC)
    columns = {
        name: [value] * len(texts) for name, value in _summarize_notices([]).items()
    }
    for row, matches in _find_phrase_positions(words).items():
        expressions = _extract_spdx_expressions(
            texts[row].as_buffer(),
            [start for start, phrase in matches if phrase == SPDX_TAG],
            words,
        )
        notices = [
            (start - words.firsts[row], phrase, expressions.get(start))
            for start, phrase in sorted(matches)
        ]
        for name, value in _summarize_notices(notices).items():
            columns[name][row] = value
    return {"n_words": words.counts, **columns}


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add license detection columns, computed from the full `text` in a single pass without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased, so
    phrases match across punctuation and line breaks. Adds these columns:

    - `n_words`: the word count.
    - `notices`: all occurrences of `PHRASES` and SPDX tags, including overlapping ones, as structs of
      `word` (zero-based start index), `phrase` and, for tags, `expression`.
    - `labels`: the sorted, distinct license families, with `unknown` for malformed or unrecognised tags.
    - `terms`: the most restrictive `LicenseTerms` across notices, using each expression's least restrictive option.
    - `score`: the confidence, from 0 to 1, that the text declares its license. A well-formed tag scores 1.

    Null texts and texts with no notices get empty lists, null terms and score 0. All rows are preserved,
    including duplicates. Input columns are passed through unless overwritten by an output column of the same name.
    """
    return with_text_columns(docs, _scan_licenses, _FINDINGS_SCHEMA)
