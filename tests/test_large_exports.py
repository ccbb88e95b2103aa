"""Streaming decoding of an export must produce exactly the same result as whole-file decoding."""

import json
import tracemalloc
from itertools import chain, repeat

import pytest

from creditloom.sources.export_decoder import (
    as_text,
    extract_column,
    collect_field_names,
    locate_records,
)
from creditloom.sources.export_folder import load_export_folder
from creditloom.sources.export_stream import StreamedExport
from creditloom.sources.exports import export_transactions, load_report
from creditloom.sources.field_names import resolve_source_fields
from creditloom.sources.large_exports import EXPORT_LIMIT_SETTING
from creditloom.storage.scratch import checkpoint
from tests.support.compare import assert_rows_equal
from tests.support.tables import T0

LIMIT = 4_000

# Synthetic records with strings and nested lists that resemble record boundaries.
RECORDS = [
    {
        "wallet": f"wället {n % 7}",
        "Type": "deposit" if n % 3 else None,
        "value": n * 10**17,
        "time": T0 + n,
        "note": ['},{"wallet": "x"}', "]]}},{", "\\", '\\"},{'][n % 4],
        "logs": [{"step": step} for step in range(n % 4)],
    }
    for n in range(120)
]
BODIES = {
    "compact list": json.dumps(RECORDS, separators=(",", ":"), ensure_ascii=False),
    "indented": json.dumps(
        {"page": 1, "transactions": RECORDS, "next": {"page": 2}}, indent=1
    ),
    "first list": json.dumps({"rows": RECORDS, "errors": []}),
    "scalars between records": json.dumps(
        [*RECORDS[:50], 1, "a", None, [], *RECORDS[50:]]
    ),
    "late field wins": json.dumps(
        [*RECORDS, {"userWallet": "last", "Type": "repay", "time": T0}]
    ),
    "broken in the middle": json.dumps(RECORDS).replace(f"{T0 + 60},", f"{T0 + 60},,"),
    "two long lists": json.dumps({"data": RECORDS, "transactions": RECORDS[:70]}),
    "another list is the long one": json.dumps({"rows": RECORDS, "data": RECORDS[:1]}),
    "repeated key": f'{{"data": {json.dumps(RECORDS)}, "data": []}}',
    "one huge record": json.dumps(
        [RECORDS[0], {**RECORDS[1], "logs": RECORDS}, RECORDS[2]]
    ),
    "cut off": json.dumps(RECORDS)[:-20],
    "one long text": json.dumps({**RECORDS[1], "note": "x" * 2 * LIMIT}),
    "numbers": str([1] * LIMIT),
    "better field after thousands": json.dumps(
        [*RECORDS * 20, {"userWallet": "last", "action": "repay", "time": T0}]
    ),
    "nested one level deeper": json.dumps({"wallet": "w", "result": {"data": RECORDS}}),
    "no list under the key": json.dumps({"data": {"rows": RECORDS}}),
    "comma at the end": json.dumps(RECORDS) + ",",
    "comma before the bracket": json.dumps(RECORDS)[:-1] + ",]",
    "two documents": json.dumps(RECORDS) * 2,
    "byte order mark": "\ufeff" + json.dumps(RECORDS),
    "odd [name] {1}": json.dumps(RECORDS),
    "small": json.dumps(RECORDS[:3]),
}


@pytest.mark.parametrize("name", BODIES)
def test_decoded_records_are_independent_of_chunk_boundaries(name):
    body = BODIES[name].encode()
    expected = locate_records(body)
    for chunk_size in (1, 7, *range(500, 510)):
        export = StreamedExport(
            (
                body[start : start + chunk_size]
                for start in range(0, len(body), chunk_size)
            ),
            longest_value=chunk_size,
        )
        batches = [
            batch for batch in list(export) if export.chosen.number in batch["list_no"]
        ]
        assert (*export.located[:2], export.chosen.count) == (
            *expected[:2],
            len(expected.records),
        )
        assert export.chosen.sources == resolve_source_fields(
            list(collect_field_names(expected.records))
        )
        for target, source in export.chosen.sources.items():
            offset = export.chosen.since[target] - 1
            values = [value for batch in batches for value in batch[target]]
            assert [None] * offset + [*map(as_text, values[offset:])] == [
                *map(as_text, extract_column(expected.records, source))
            ]


@pytest.mark.parametrize(
    ("middle", "shape"),
    [(b'{}], "transactions": [', "transactions"), (b'{"cut": "off, ', "malformed")],
)
def test_memory_is_bounded_for_large_multi_list_or_malformed_file(middle, shape):
    block = json.dumps(RECORDS).encode()[1:-1] + b","
    export = StreamedExport(
        chain(
            [b'{"data": ['], repeat(block, 500), [middle], repeat(block, 500), [b"{}]}"]
        )
    )
    tracemalloc.start()
    try:
        record_count = sum(len(columns["record_no"]) for columns in export)
        assert tracemalloc.get_traced_memory()[1] < 1000 * len(block) / 2
    finally:
        tracemalloc.stop()
    assert export.located.shape == shape and record_count >= 500 * len(RECORDS)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("exports")
    for name, body in BODIES.items():
        (path / f"{name}.json").write_bytes(body.encode())
    return str(path)


@pytest.fixture(scope="module")
def whole(spark, folder):
    return checkpoint(load_export_folder(spark, folder))


@pytest.fixture
def tiny_pieces(spark, whole):
    """Lower the large-file threshold to a few kilobytes and make Spark fail on whole-file reads above it."""
    config_keys = (EXPORT_LIMIT_SETTING, "spark.sql.sources.binaryFile.maxLength")
    for key in config_keys:
        spark.conf.set(key, LIMIT)
    yield
    for key in config_keys:
        spark.conf.unset(key)


def test_chunked_load_matches_whole_file_load(spark, folder, whole, tiny_pieces):
    chunked_df = checkpoint(load_export_folder(spark, folder))
    assert_rows_equal(export_transactions(chunked_df), export_transactions(whole))
    assert_rows_equal(load_report(chunked_df), load_report(whole))


def test_large_export_loads_from_hadoop_only_filesystem(
    spark, tiny_pieces, tmp_path, hadoop_only
):
    (tmp_path / "large.json").write_text(BODIES["two long lists"])
    report_df = load_report(checkpoint(load_export_folder(spark, hadoop_only)))
    assert_rows_equal(report_df.select("status", "rows_in"), [("loaded", 70)])
