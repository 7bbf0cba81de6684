"""Test closed syncmers against a reference implementation and check their properties."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicktide.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    format_fingerprint,
    jaccard_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset, multiset_of, make_df


def spark_xxhash64(*values):
    """Reproduce Spark's `xxhash64` for strings and longs."""
    parts = (
        v.encode() if isinstance(v, str) else np.int64(v).tobytes() for v in values
    )
    unsigned = reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)
    return (unsigned + 2**63) % 2**64 - 2**63


def reference_anchors(text, scheme):
    tokens = [
        spark_xxhash64(token) for token in re.findall(scheme.token_pattern, text or "")
    ]
    anchors = []
    for position in range(len(tokens) - scheme.k + 1):
        kmer = tokens[position : position + scheme.k]
        smer_hashes = [
            spark_xxhash64(*kmer[n : n + scheme.s])
            for n in range(scheme.k - scheme.s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((position, spark_xxhash64(*kmer)))
    return anchors or [(0, spark_xxhash64(*tokens))]


def generate_text(seed, word_count):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(word_count))


@pytest.mark.parametrize(
    "scheme", [Syncmers(), Syncmers(3, 2), Syncmers(7, 5, CHARACTER_PATTERN)]
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, scheme):
    rows = [(doc_id, text and text[:3000]) for doc_id, text in EDGE_CASE_ROWS]
    actual = scheme.fingerprints(documents(spark, rows)).collect()
    assert Counter((row.doc_id, *map(tuple, row.anchors)) for row in actual) == Counter(
        (doc_id, *reference_anchors(text, scheme)) for doc_id, text in rows
    )


def test_anchors_cover_entire_long_text_with_bounded_gaps(odd, nothing):
    scheme = Syncmers()
    (row,) = scheme.fingerprints(odd.filter(F.col("doc_id") == 2**62)).collect()
    positions = [
        -1,
        *(anchor.position for anchor in row.anchors),
        80_000 - scheme.k + 1,
    ]
    assert np.diff(positions).max() <= scheme.k - scheme.s
    assert len(row.anchors) / 80_000 == pytest.approx(2 / 5, abs=0.02)
    assert scheme.fingerprints(nothing).isEmpty()


def test_jaccard_similarity_approximates_text_overlap(spark):
    start = generate_text(1, 600)
    end = generate_text(2, 300)
    other = generate_text(3, 300)
    pairs = [
        (1, start, start),
        (2, f"{start} {end}", f"{other} {start}"),
        (3, end, other),
    ]
    pairs_df = make_df(spark, "n int, a string, b string", [*pairs, (4, None, "")])
    a, b = (Syncmers().anchors(F.col(name)) for name in "ab")
    actual = sorted(
        pairs_df.select(
            "n",
            jaccard_similarity(a, b),
            format_fingerprint(a) == format_fingerprint(b),
        ).collect()
    )
    assert [row[1] for row in actual] == pytest.approx([1, 0.5, 0, 1], abs=0.04)
    assert [row[2] for row in actual] == [True, False, False, True]


def test_locate_finds_every_occurrence_of_passage(spark):
    passage = generate_text(1, 40)
    texts = [
        f"{generate_text(2, 17)} {passage} {generate_text(3, 5)} {passage}",
        generate_text(4, 100),
        passage,
        None,
    ]
    passages_df = make_df(spark, "passage_id int, text string", [(7, passage)])
    matches_df = Syncmers().locate(
        passages_df, documents(spark, list(enumerate(texts))), min_anchors=5
    )
    assert row_multiset(matches_df, "passage_id", "doc_id", "shift") == multiset_of(
        (7, 0, 17), (7, 0, 62), (7, 2, 0)
    )


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(ValueError, match="less than k"):
        Syncmers(k=3, s=3)
