"""Test the context tree model and the unigram baseline against reference implementations."""

from math import log10

import pytest

from clicktide.llm.context_tree import ContextTree
from clicktide.llm.queries import language_model_scores
from clicktide.llm.unigram import UnigramModel
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, PROSE, documents
from tests.support import row_multiset, multiset_of

TRAINING_TEXTS = [
    PROSE,
    "abracadabra abracadabra",
    "abracadabra abracadabra",
    "süß",
    "",
    None,
]
EVALUATION_TEXTS = [*TRAINING_TEXTS[1:], "the lazy fox", "Zzz 日本"]


def test_context_tree_scores_match_reference_for_any_broadcast_size(spark):
    tree = ContextTree.fit(documents(spark, list(enumerate(TRAINING_TEXTS))), depth=2)
    expected = [
        plain.context_tree_score(TRAINING_TEXTS, text, depth=2)
        for text in EVALUATION_TEXTS
    ]
    for broadcast_keys in (0, 12):
        scored = tree.score(
            documents(spark, list(enumerate(EVALUATION_TEXTS))), broadcast_keys
        )
        rows = sorted(scored.collect())
        assert [row.log10_probability for row in rows] == pytest.approx(expected)
    assert rows[0].bits_per_byte == pytest.approx(-expected[0] / log10(2) / 24)


def test_untrained_context_tree_scores_eight_bits_per_byte(spark, nothing):
    tree = ContextTree.fit(nothing, depth=0)
    assert row_multiset(
        tree.score(documents(spark, [(1, PROSE)])), "bits_per_byte"
    ) == multiset_of((8.0,))
    assert tree.score(nothing).isEmpty()


def test_context_tree_rejects_depth_exceeding_key_size(nothing):
    with pytest.raises(ValueError, match="depth"):
        ContextTree.fit(nothing, depth=7)


def test_unigram_scores_match_reference_for_any_broadcast_size(spark):
    model = UnigramModel.fit(documents(spark, list(enumerate(TRAINING_TEXTS))))
    expected = [
        pytest.approx(row)
        for row in plain.unigram_scores(TRAINING_TEXTS, EVALUATION_TEXTS)
    ]
    for broadcast_keys in (0, 3, 1000):
        scored = model.score(
            documents(spark, list(enumerate(EVALUATION_TEXTS))), broadcast_keys
        )
        assert [tuple(row[2:]) for row in sorted(scored.collect())] == expected


def test_untrained_unigram_model_has_empty_vocabulary(odd, nothing):
    scored = UnigramModel.fit(nothing).score(odd)
    assert row_multiset(scored, "n_known", "log10_probability") == {
        (0, 0.0): len(EDGE_CASE_ROWS)
    }


def test_report_scores_all_edge_cases_without_training_on_held_out_rows(
    spark, odd, tmp_path
):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    rows = language_model_scores(spark, str(tmp_path)).collect()

    training_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if not plain.held_out(doc_id, 5)
    ]
    assert 0 < len(training_texts) < len(EDGE_CASE_ROWS)
    expected = plain.unigram_scores(
        training_texts, [text for _, text in EDGE_CASE_ROWS]
    )
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in rows)
    assert actual == [pytest.approx(row) for row in sorted(expected)]
    assert all(
        row.held_out == plain.held_out(row.doc_id, 5) and row.score < 0 for row in rows
    )
    expected_train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    assert {row.train_tokens for row in rows} == {expected_train_tokens}
