"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shelfcast import cluster
from shelfcast.llm import jobs, simhash
from shelfcast.llm.bk_tree import build_tree, search_tree
from shelfcast.llm.components import connected_components, reduce_to_star_edges
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import to_records, session_settings, read_table_rows, values


def expected_fingerprint(text) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, has_edge) -> dict:
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += [other for other in nodes if has_edge(node, other)]
    return roots


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(-300, 300), min_size=1, max_size=80, unique=True),
    st.integers(0, 3),
)
def test_bk_tree_finds_exactly_the_fingerprints_within_radius(fingerprints, radius):
    nodes = np.array(fingerprints)
    probes = np.arange(-20, 20)
    probe_indices, node_indices = search_tree(nodes, build_tree(nodes), probes, radius)
    expected = [
        (p, n)
        for p in range(-20, 20)
        for n in sorted(fingerprints)
        if hamming_distance(p, n) <= radius
    ]
    assert (
        sorted(zip(probes[probe_indices], nodes[node_indices], strict=True)) == expected
    )


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_star_edges_preserve_connectivity(edges):
    nodes = {node for edge in edges for node in edge}
    roots = find_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = dict(zip(*reduce_to_star_edges(*np.array(edges).T), strict=True))
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:], strict=False), (200, 201), (201, 200), (300, 300)]
    components_df = connected_components(table(spark, "node long, other long", edges))
    expected = [*((node, 0) for node in range(1, 100)), (201, 200)]
    assert values(components_df, "node", "root", by=["node"]) == expected


@pytest.mark.parametrize("broadcast_limit", [cluster.BROADCAST_LIMIT_BYTES, 0])
def test_skewed_shards_preserve_connectivity(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng, fingerprints = random.Random(2), [0]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    edges_df = simhash.find_near_duplicate_edges(
        table(spark, "fingerprint long", zip(fingerprints)), 2, tree_nodes=16
    )
    roots = find_connected_components(
        set(fingerprints), lambda a, b: hamming_distance(a, b) <= 2
    )
    actual = dict(values(connected_components(edges_df), "node", "root", by=()))
    assert actual == {node: root for node, root in roots.items() if node != root}


def make_band_collisions(count: int) -> list[int]:
    """Generate fingerprints whose lowest 22 bits are 0, each with a neighbor at Hamming distance 1-3."""
    rng, fingerprints = random.Random(3), set()
    while len(fingerprints) < count:
        fingerprint = rng.getrandbits(42) << 22
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(22, 64), rng.randint(1, 3))
        )
        fingerprints |= {fingerprint - 2**63, (fingerprint ^ flip_mask) - 2**63}
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [2, 3])
def test_hot_band_is_split_and_near_duplicates_share_a_bucket(spark, radius):
    fingerprints = make_band_collisions(1000)
    buckets_by_fingerprint = defaultdict(set)
    df = table(spark, "fingerprint long", zip(fingerprints))
    assignments = to_records(simhash.assign_lsh_buckets(df, radius, limit=30))
    for row in assignments:
        buckets_by_fingerprint[row["fingerprint"]].add(row["bucket"])
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= radius
    ]
    assert near_pairs and all(
        buckets_by_fingerprint[a] & buckets_by_fingerprint[b] for a, b in near_pairs
    )
    assert max(Counter(row["bucket"] for row in assignments).values()) <= 30


def test_buckets_still_oversized_after_splitting_preserve_connectivity(spark):
    fingerprints = [
        *make_band_collisions(100),
        *random.Random(4).sample(range(2**12), 60),
    ]
    df = table(spark, "fingerprint long", zip(fingerprints))
    edges_df = simhash.find_near_duplicate_edges(df, 2, tree_nodes=16, bucket_trees=1)
    roots = find_connected_components(
        set(fingerprints), lambda a, b: hamming_distance(a, b) <= 2
    )
    star_edges = reduce_to_star_edges(
        *np.array(values(edges_df, "node", "other", by=())).T
    )
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(zip(*star_edges, strict=True)) == expected


def test_fingerprint_handles_edge_case_short_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one TWO",
        "a b c d",
        "la " * 70_000,
        generate_text(1, 40_000),
    ]
    fingerprints_df = documents(spark, texts).withColumn(
        "print", simhash.fingerprint("text")
    )
    actual = [
        fingerprint % 2**64
        for fingerprint in values(fingerprints_df, "print", by=["doc_id"])
    ]
    assert actual == [expected_fingerprint(text) for text in texts]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (None, text_a),
        (None, text_c),
        (7, None),
        (6, " "),
    ]
    schema = "doc_id long, text string, row int, first int, fingerprint int"
    df = table(spark, schema, [(*row, 1, 2, 3) for row in rows])
    groups = values(simhash.near_duplicate_groups(df), "doc_id", "component_id", by=())
    assert Counter(groups) == Counter(
        [(4, 4)] * 3 + [(None, 4), (None, None), (7, 6), (6, 6)]
    )
    deduped_rows = values(simhash.drop_near_duplicates(df), *df.columns, by=())
    expected = [(4, text_a), (4, text_b), (None, text_c), (6, " ")]
    assert Counter(deduped_rows) == Counter((*row, 1, 2, 3) for row in expected)
    assert to_records(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_job_matches_brute_force(spark, small_data):
    fingerprints = [
        expected_fingerprint(row["text"])
        for row in read_table_rows(small_data, "documents")
    ]
    roots = find_connected_components(
        range(len(fingerprints)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2,
    )
    result_df = jobs.near_duplicates(spark, small_data)
    expected = [
        (f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert values(result_df, "fingerprint", "component_id", by=["doc_id"]) == expected


def test_drop_near_duplicates_shuffles_texts_once(spark, small_data, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(
            jobs.read_table(spark, small_data, "documents")
        )
        plan_above_scan, _, _ = plan_of(deduped_df).partition("FileScan")
    assert plan_above_scan.count("Exchange") == 1
