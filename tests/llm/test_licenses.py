import pytest

from creditloom.llm import queries
from creditloom.llm.license_expressions import LicenseTerms, evaluate, to_postfix
from creditloom.llm.licenses import BASE_PHRASES, PHRASES, SPDX_TAG, with_licenses
from tests.llm.corpus import (
    alphanumeric_words,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal, records

# Synthetic license notices mapped to their expected labels and terms.
NOTICES = {
    "Released under the MIT\nLicense. mit-license, MIT licensed": (
        ("mit",),
        "permissive",
    ),
    "CC BY-NC 4.0 cc cc by by": (("cc-by", "cc-by-nc"), "restricted"),
    "All rights reserved.": (("all-rights-reserved",), "reserved"),
    "All rights reserved. See the Apache License": (
        ("all-rights-reserved", "apache"),
        "permissive",
    ),
    "é /* SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause) */ and": (
        ("bsd", "gpl"),
        "permissive",
    ),
    "<!-- spdx-license-identifier: MPL-2.0 AND MIT -->\nOR ISC": (
        ("mit", "mpl"),
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: MIT OR": (("unknown",), "unknown"),
    "SPDX-License-Identifier: ISC " * 20_000: (("isc",), "permissive"),
    "SPDX-License-Identifier": (("unknown",), "unknown"),
    "submit license, émit license, and so ends with mit": ((), None),
    "license starts the next text": ((), None),
    f"{generate_text(1, 300_000)} GNU General Public License": (("gpl",), "copyleft"),
}


def places(text: str | None, phrases) -> list[tuple[int, str]]:
    words = alphanumeric_words(text)
    phrases_by_first_word = {}
    for phrase in sorted(phrases):
        phrases_by_first_word.setdefault(phrase.split()[0], []).append(phrase.split())
    candidates = (
        (start, phrase)
        for start, word in enumerate(words)
        for phrase in phrases_by_first_word.get(word, ())
    )
    return [
        (start, " ".join(phrase))
        for start, phrase in candidates
        if words[start : start + len(phrase)] == phrase
    ]


def test_to_postfix_respects_precedence_and_parentheses():
    assert to_postfix("A or B AND C WITH D or E") == "a b c d with and or e or".split()
    assert to_postfix("((A or B)) and(C)") == "a b or c and".split()


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-SA-4.0", LicenseTerms.PERMISSIVE),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-SA-4.0", LicenseTerms.RESTRICTED),
        ("GPL-2.0 WITH Classpath-exception-2.0", LicenseTerms.WEAK_COPYLEFT),
        ("GPL-2.0 WITH Other-exception", LicenseTerms.COPYLEFT),
        ("LicenseRef-own OR 0BSD", LicenseTerms.PUBLIC_DOMAIN),
        ("MITNFA AND MIT", LicenseTerms.UNKNOWN),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000, LicenseTerms.PERMISSIVE, id="deep"
        ),
    ],
)
def test_expression_evaluates_to_least_restrictive_satisfying_terms(expression, terms):
    assert evaluate(expression).terms == terms


@pytest.mark.parametrize(
    "expression",
    ["", "AND", "MIT ISC", "(MIT", "MIT)", "()", "MIT (ISC)", "(MIT OR ISC) WITH X"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_detects_notices_and_handles_edge_case_rows(spark):
    rows = build_edge_case_rows(NOTICES)
    actual = records(with_licenses(create_documents_df(spark, rows).coalesce(1)))
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["labels"], row["terms"]) == NOTICES.get(row["text"], ((), None))
        assert [
            (notice["word"], notice["phrase"]) for notice in row["notices"]
        ] == places(row["text"], [*PHRASES, SPDX_TAG])
        assert row["n_words"] == len(alphanumeric_words(row["text"]))
        assert 0.5 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
    assert with_licenses(create_documents_df(spark, [])).collect() == []


def test_sample_document_findings_match_brute_force_search(spark, larger_tables):
    expected = []
    for row in records(queries.read_corpus_table(spark, larger_tables)):
        matches = places(row["text"], BASE_PHRASES)
        first_last_positions = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = ",".join(sorted({BASE_PHRASES[phrase] for _, phrase in matches}))
        expected.append(
            (
                row["doc_id"],
                len(alphanumeric_words(row["text"])),
                len(matches),
                *first_last_positions,
                labels,
            )
        )
    result = queries.license_findings(spark, larger_tables)
    assert_rows_equal(result.drop("labels", "score", "terms"), expected)
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in records(result)
    )
