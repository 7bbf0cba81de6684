"""Test SimHash grouping and Hamming search against a brute-force pairwise reference."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktide.llm.hamming import find_spanning_edges
from clicktide.llm.queries import simhash_groups
from clicktide.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm import plain
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import row_multiset, make_df


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64 - 2**63


@given(st.text("aB Éé\t\n\x0b\x1c "))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text) % 2**64 == plain.fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 512), (3, 12), (2, 512), (4, 512)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, cell_size
):
    rng = random.Random(1)
    values = {
        flip_bits(centre, rng.sample(bits, rng.randrange(7)))
        for bits in (
            range(64),
            range(14),
            range(25, 39),
            range(50, 64),
            range(0, 64, 5),
        )
        for centre in [rng.getrandbits(64) for _ in range(4)]
        for _ in range(30)
    }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = row_multiset(find_spanning_edges(fingerprints_df, max_distance, cell_size))
    pairs = plain.find_near_duplicate_pairs(
        {value: value for value in values}, max_distance
    )
    assert plain.groups(values, edges) == plain.groups(values, pairs)


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    edges = row_multiset(find_spanning_edges(cluster_df, max_distance=3))
    assert set(plain.groups(range(1024), edges).values()) == {0}
    assert edges.total() < 10 * 1024


def test_edge_case_rows_use_min_doc_id_as_component_id(odd):
    groups = row_multiset(group_near_duplicates(odd), "doc_id", "component_id")
    singletons = [(doc_id, doc_id) for doc_id in (6, 6, None, -7, 2**62, 9)]
    assert groups == Counter(
        [(1, 1), (1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (None, 3), *singletons]
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    documents_df = documents(
        spark, [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} and a bit more")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 3, 6, 6, None, -7, 8, 9)
    )


def test_deduplication_of_empty_input_returns_no_rows(nothing):
    assert drop_near_duplicates(nothing).isEmpty()


def test_simhash_groups_match_brute_force_on_sample_data(spark, data_dir, sample):
    fingerprints = {
        row.doc_id: plain.fingerprint(row.text) for row in sample("documents").collect()
    }
    component_ids = plain.groups(
        fingerprints, plain.find_near_duplicate_pairs(fingerprints)
    )
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert row_multiset(simhash_groups(spark, data_dir("sf0.001"))) == expected


def test_documents_are_joined_to_groups_without_broadcast(odd, capsys):
    groups_df = group_near_duplicates(odd)
    groups_df.collect()
    groups_df.explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    ]
    assert joins
    assert not any("Broadcast" in line for line in joins)
