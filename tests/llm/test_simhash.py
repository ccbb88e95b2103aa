import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh64_intdigest

from creditloom.llm import queries
from creditloom.llm.components import connected_components
from creditloom.llm.hamming_balls import build_hamming_edges
from creditloom.llm.joins import skew_join_groups
from creditloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from creditloom.storage.scratch import scratch_table
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    whitespace_words,
)
from tests.support.compare import assert_rows_equal, records


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def simhash(text: str | None) -> int:
    words = whitespace_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges) -> dict:
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = partition(
        (value for _, value in fingerprints),
        find_near_duplicate_pairs((value for _, value in fingerprints), 4),
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize(
    ("radius", "cell_variants"),
    [(0, 100), (1, 20), (3, 1 << 20), (4, 20_000), (4, 1500)],
)
def test_hamming_components_match_brute_force_regardless_of_cell_splits(
    spark, radius, cell_variants
):
    rng, fingerprints = random.Random(radius), set()
    for cluster_size in (150, *[4] * 30):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                to_signed_int64(
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
                )
            )
    table = scratch_table(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        ).coalesce(2)
    )
    edges = build_hamming_edges(table, radius, cell_variants).collect()
    expected_pairs = find_near_duplicate_pairs(fingerprints, radius)
    assert partition(fingerprints, edges) == partition(fingerprints, expected_pairs)


def test_connected_components_resolves_chain_and_star_across_partitions(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 300)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], leaf) for leaf in nodes[101:]),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint").repartition(6), 40
    )
    expected_components = partition([*nodes, 5000], edges)
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for node, component in expected_components.items()
            if node != min(component)
        ],
    )


def test_salted_join_on_hot_key_matches_left_join(spark):
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 800 THEN id END AS key"
    )
    groups_df = (
        skewed_df.filter("key < 700")
        .groupBy("key")
        .agg(count("*").alias("group_size"), F.max("id").alias("last"))
    )
    joined_df = skew_join_groups(
        skewed_df, groups_df, "key", col("id"), max_broadcast_rows=0
    )
    assert_rows_equal(joined_df, skewed_df.join(groups_df, "key", "left"))


def test_handles_edge_case_rows_and_duplicates(spark):
    long_text = generate_text(1, 3000)
    rows = build_edge_case_rows(
        [
            long_text,
            long_text.upper(),
            long_text + " one more",
            generate_text(2, 3000),
            *["copied again and again here"] * 50,
        ]
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in expected_groups(rows)
    ]
    docs = create_documents_df(spark, rows)
    assert_rows_equal(find_near_duplicate_groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(canonical_id,) for _, _, canonical_id in expected},
    )


def test_keeps_distinct_texts_with_same_doc_id(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (2, generate_text(3, 50)),
        (2, generate_text(3, 50)),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id", "text"),
        [rows[0], rows[2], rows[3]],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_document_groups_match_all_pairs_comparison(spark, larger_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in records(queries.read_corpus_table(spark, larger_tables))
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected_groups(rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, larger_tables), expected)
