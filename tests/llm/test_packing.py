"""Test token ids against the `tokenizers` library, the bin packing heuristic, and round trips."""

import math
import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm.packing import (
    DEFAULT_TOKENIZER,
    SumOfSquaresPacker,
    pack_documents,
    build_training_sequences,
)
from clicktide.llm.queries import packing_plan
from clicktide.llm.tokens import WORD_SEPARATOR, load_encoder
from tests.llm.corpora import EDGE_CASE_ROWS

FRAGMENTS = [
    *" \n\t\x1c\x85 　aé1.|😀",
    "'s",
    "the",
    "<|endoftext|>",
    WORD_SEPARATOR,
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@cache
def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_str(definition(name))


def encode_text(text, name=DEFAULT_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_gapless(chunks, capacity):
    sorted_chunks = sorted(chunks, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence in groupby(sorted_chunks, lambda row: row.sequence_id):
        next_offset = 0
        for row in sequence:
            assert row.offset == next_offset
            next_offset += row.length
        assert next_offset <= capacity


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_batch_encoding_matches_per_text_encoding(name, texts):
    encoded = load_encoder(definition(name))(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        encode_text(text, name) for text in texts
    ]


def test_packer_minimizes_sum_of_squared_gap_counts():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    gaps = []

    def compute_cost(bin_index, size):
        counts = Counter(gap - size * (i == bin_index) for i, gap in enumerate(gaps))
        return sum(count**2 for gap, count in counts.items() if gap)

    for size in (rng.randint(1, 20) for _ in range(400)):
        candidate_costs = [
            compute_cost(i, size) for i, gap in enumerate(gaps) if gap >= size
        ]
        bin_index, offset = packer.place(size)
        if candidate_costs:
            assert compute_cost(bin_index, size) == min(candidate_costs)
        else:
            gaps.append(20)
        assert offset == 20 - gaps[bin_index] <= 20 - size
        gaps[bin_index] -= size


def test_edge_case_documents_round_trip_through_packed_sequences(odd):
    packed = pack_documents(odd, sequence_tokens=151, shard_bytes=300_000).cache()
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in build_training_sequences(packed).collect()
    }
    packed.unpersist()
    assert_gapless(chunks, 151)

    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*encode_text(text), 0]
        for chunk_index, end in enumerate(
            range(len(ids) % 151 or 151, len(ids) + 1, 151)
        ):
            start = max(end - 151, 0)
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected[doc_id, chunk_index, start, checksum, *ids[start:end]] += 1
    unpacked = (
        (row, sequences[row.sequence_id][row.offset :][: row.length]) for row in chunks
    )
    assert Counter((*row[:3], row.ids_crc32, *ids) for row, ids in unpacked) == expected


def test_empty_input_produces_no_sequences(nothing):
    assert pack_documents(nothing).isEmpty()


def test_sample_sequence_count_is_within_half_a_percent_of_lower_bound(spark, data_dir):
    chunks = packing_plan(spark, data_dir("sf0.01")).collect()
    assert_gapless(chunks, 2048)
    lower_bound = math.ceil(sum(row.length for row in chunks) / 2048)
    assert len({row.sequence_id for row in chunks}) <= 1.005 * lower_bound
