"""Test the positional index and benchmark decontamination against a sliding-window reference."""

import random
from collections import Counter
from functools import partial
from hashlib import sha256

import pytest

from clicktide.llm.bloom import BLOCKS, possibly_in
from clicktide.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    index_documents,
)
from clicktide.llm.phrase_index import PositionalIndex
from clicktide.llm.queries import benchmark_overlap
from tests.llm import plain
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, PROSE, documents
from tests.support import row_multiset, multiset_of, make_df

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("blocks", [BLOCKS, 1], ids=["roomy filter", "full filter"])
def test_overlaps_match_reference_on_edge_case_and_repetitive_texts(
    spark, monkeypatch, blocks
):
    bloom_filter = partial(possibly_in, blocks=blocks)
    monkeypatch.setattr("clicktide.llm.phrase_index.possibly_in", bloom_filter)
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAb") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(rng.randrange(90))) for n in range(40)
    ]
    items = [
        *(
            (n, generate_text(num_words))
            for n, num_words in enumerate([8, 9, 10, 11, 14, 14, 20, 30, 30, 30, 30])
        ),
        *(
            (20, PROSE),
            (20, PROSE),
            (21, "QUICK, brown"),
            (22, "één"),
            (23, "Één"),
            (None, "end"),
        ),
        *(
            (24, None),
            (25, "?!"),
            (26, LONG_TEXT[-120:]),
            (27, "spam " * 12),
            (28, "fox dog cat"),
        ),
    ]
    actual = measure_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items), slop=1
    ).collect()
    expected = plain.find_benchmark_overlaps([text for _, text in rows], items)
    assert Counter((*row[:3], *row.items) for row in actual) == Counter(
        (doc_id, num_words, num_matched, *item_ids)
        for (doc_id, _), (num_words, num_matched, item_ids) in zip(
            rows, expected, strict=True
        )
    )


def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path):
    filler = "a b c d " * 7 + "a b "
    texts = [
        "a b rare c d",
        "a b rare x c d",
        "b a rare c d",
        "a b rare x x x c d",
        "a rare c d",
    ]
    docs = documents(
        spark, [(n, f"{filler}x x {text}") for n, text in enumerate(texts)]
    )
    index_documents(docs, str(tmp_path / "index"))

    phrases = make_df(
        spark, "phrase bigint, words array<string>", [(7, texts[0].split())]
    )
    matches = PositionalIndex.open(spark, str(tmp_path / "index")).search(
        phrases, slop=2
    )
    assert row_multiset(matches, "phrase", "start", "distance") == multiset_of(
        (7, 32, 0), (7, 32, 1), (7, 32, 1)
    )


def test_drops_only_contaminated_rows(spark, odd):
    clean_docs = drop_contaminated(
        odd, make_df(spark, ITEM_SCHEMA, [(1, f"Question: {PROSE}?")])
    )
    assert row_multiset(clean_docs) == row_multiset(
        odd.filter("doc_id IS NULL OR doc_id NOT IN (1, 2)")
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, PROSE)]), ([(1, PROSE)], [])])
def test_empty_corpus_or_benchmark_has_no_overlap(spark, rows, items):
    result = measure_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    )
    assert [row.n_hit for row in result.collect()] == [0] * len(rows)


def test_sample_report_matches_reference_without_python_udfs(
    spark, data_dir, sample, capsys
):
    doc_ids, texts = zip(
        *sample("documents").select("doc_id", "text").collect(), strict=True
    )
    expected = plain.find_benchmark_overlaps(texts, sample("benchmark").collect())
    report = benchmark_overlap(spark, data_dir("sf0.001")).drop("n_near_items")
    assert row_multiset(report) == Counter(
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, (num_words, num_matched, item_ids) in zip(
            doc_ids, expected, strict=True
        )
    )
    report.explain()
    assert "Python" not in capsys.readouterr().out
