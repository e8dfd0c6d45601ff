import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from lapsewise.llm import queries
from lapsewise.llm.components import connected_components
from lapsewise.llm.simhash import ALL_BITS, SimHash, covering_masks
from tests.llm.corpora import EDGE_CASE_ROWS, prose, read_column_by_doc_id, write_corpus
from tests.support import make_df, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows) -> Counter:
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    groups = {i: {i} for i in range(len(rows))}
    for i, j in combinations(groups, 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[i] | groups[j], merged)
    min_doc_ids = [
        min((rows[j][0] for j in groups[i] if rows[j][0] is not None), default=None)
        for i in groups
    ]
    return Counter(
        (row[0], f"{fingerprints[i]:016x}", min_doc_ids[i])
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = covering_masks(ALL_BITS, radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        (mask % 2**64).bit_count() <= 32 for mask in masks
    )
    for bit_positions in combinations(range(64), radius):
        diff_bits = sum(1 << bit for bit in bit_positions)
        assert any(diff_bits & ~mask == 0 for mask in masks)


def test_bucket_splitting_preserves_all_edges_in_dense_cluster(spark):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample([*range(30), 63], rng.randint(0, 3)))
        for _ in range(500)
    }
    signed_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    actual = {
        frozenset(value % 2**64 for value in edge)
        for edge in collect_tuples(SimHash(max_bucket=4).links(signed_df))
    }
    assert actual == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    }


def test_connected_components_on_long_chain_and_star_graph(spark, as_if_large):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 2_000)),
        (7_000, 7_000),
    ]
    roots = dict(
        collect_tuples(
            connected_components(make_df(spark, edges, "a long, b long").repartition(5))
        )
    )
    assert roots == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(1_001, 2_000), 5_000], 1_000
    )


def test_groups_match_all_pairs_comparison(spark, sample_dir, tmp_path):
    near_duplicates = {1_000 + i: prose(0, 1_000 + 5 * i) for i in range(60)}
    rows = [
        (doc_id, text, None)
        for doc_id, text in (
            read_column_by_doc_id(sample_dir, "documents", "text") | near_duplicates
        ).items()
    ]
    expected = reference_groups(rows)
    assert len({(fingerprint, group) for _, fingerprint, group in expected}) > len(
        {group for *_, group in expected}
    )
    assert (
        Counter(
            collect_tuples(
                queries.near_duplicate_groups(spark, write_corpus(tmp_path, rows))
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = reference_groups(EDGE_CASE_ROWS)
    assert Counter(collect_tuples(SimHash().groups(odd_docs))) == expected
    deduped_rows = SimHash().deduplicate(odd_docs).collect()
    assert set(deduped_rows) <= set(odd_docs.collect())
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [1, 4, 5, 7, 8, 9, 10, 12, 12, None, -(2**63), 2**63 - 1]
    )
    assert SimHash().groups(no_docs).isEmpty()
