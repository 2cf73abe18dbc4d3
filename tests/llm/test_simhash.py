"""Test SimHash fingerprints, tiles and connected components against brute-force references."""

import itertools
import random
import re
import string

import pytest
import xxhash

from secondcart.llm.components import connected_components
from secondcart.llm.simhash import SimHash
from secondcart.workspace import materialize
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def signed(value):
    return value - 2**64 * (value >= 2**63)


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pairs_within_hamming_distance(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 1_500)
    near_duplicates = [(10 + n, f"{base_text} tail{n}") for n in range(12)]
    duplicates = [
        (40 + n, base_text.upper() if n % 2 else base_text.replace(" ", "\t "))
        for n in range(20)
    ]
    distinct_rows = [(100 + n, generate_text(100 + n, 80)) for n in range(20)]
    return [
        *near_duplicates,
        *duplicates,
        *distinct_rows,
        (500, generate_text(2, 100_000)),
        *make_edge_case_rows(),
    ]


def test_groups_match_brute_force(spark, rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 3)
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        members = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if roots[other_fingerprint] == roots[fingerprint]
        ]
        component_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append((doc_id, fingerprint, component_id, len(members)))
    actual = (
        SimHash().groups(with_conflicting_columns(documents(spark, rows))).collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 1


def test_deduplicate_keeps_one_row_per_group(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    component_ids = {row.component_id for row in SimHash().groups(docs_df).collect()}
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # ID 1101 appears twice because its two unrelated texts form separate groups.
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(zip([*component_ids, 1_101]))


@pytest.mark.parametrize("radius", [3, 6])
def test_small_shards_and_tiles_preserve_connectivity(spark, configure, radius):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1}
    for size in (150, *[6] * 40):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            bits_to_flip = rng.sample(range(64), rng.randint(1, radius + 1))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in bits_to_flip))
        fingerprints.update(cluster)
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = materialize(
        create_df(spark, zip(fingerprints), "fingerprint long"), "fingerprints"
    )
    edges = (
        SimHash(radius=radius, shard_size=32, tile_size=8)
        .links(fingerprints_df)
        .collect()
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, radius)
    )


def test_tile_pairs_are_pruned_by_popcount_difference(spark):
    fingerprints_df = create_df(
        spark, [(2**popcount - 1,) for popcount in range(40)], "fingerprint long"
    )
    pairs = SimHash().tile_pairs(SimHash().tiles(fingerprints_df)).collect()
    assert {right[0].bit_count() - left[0].bit_count() for left, right in pairs} == {
        0,
        1,
        2,
        3,
    }


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 60)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []
