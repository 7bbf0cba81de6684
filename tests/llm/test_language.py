"""Test language identification against unhashed n-gram naive Bayes and on held-out documents."""

import re
from collections import Counter

import numpy as np
import pytest

from clicktide.llm.language import BUCKETS, SMOOTHING, LanguageModel, hash_ngrams
from clicktide.llm.queries import document_languages
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, PROSE, documents
from tests.support import row_multiset

TRAINING_ROWS = [
    (1, "Der schnelle braune Fuchs springt über den faulen Hund", "de"),
    (2, PROSE, "en"),
    (3, "A word or two, 42 in all.", "en"),
    (4, "これは日本語のテキストです", "ja"),
]
UNUSABLE_ROWS = [(5, "sans étiquette", None), (6, None, "xx")]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(spark, TRAINING_ROWS + UNUSABLE_ROWS, "lang string")
    )


def extract_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    ]


def test_posteriors_match_unhashed_naive_bayes(model):
    texts = ["Hund", "the", "a", "über 9 Füchse", "日本"]
    for text, (language, score) in zip(texts, model.predict(texts), strict=True):
        joint_scores, script_probs = {}, {}
        for label in ("de", "en", "ja"):
            examples = [example for _, example, lang in TRAINING_ROWS if lang == label]
            counts = Counter(
                ngram for example in examples for ngram in extract_ngrams(example)
            )
            total = counts.total() + SMOOTHING * BUCKETS
            likelihoods = [
                (ngram, (counts[ngram] + SMOOTHING) / total)
                for ngram in extract_ngrams(text)
            ]
            joint_scores[label] = len(examples) * np.prod(
                [p**0.25 for _, p in likelihoods]
            )
            likelihood_ratio = np.prod(
                [
                    p * BUCKETS
                    for ngram, p in likelihoods
                    if len(ngram) == 1 and ngram != " "
                ]
            )
            script_probs[label] = likelihood_ratio / (likelihood_ratio + 1)
        assert language == max(joint_scores, key=joint_scores.get)
        posterior = joint_scores[language] / sum(joint_scores.values())
        assert score == pytest.approx(posterior * script_probs[language], rel=1e-4)


def test_long_text_keeps_ngrams_across_chunk_boundaries():
    texts = ["", PROSE * 15_000, "a"]
    flat_indices = np.concatenate(
        [chunk for _, chunk in hash_ngrams(texts, np.arange(3))]
    )
    assert np.bincount(flat_indices // BUCKETS).tolist() == [
        len(extract_ngrams(text)) for text in texts
    ]


def test_only_texts_without_letters_are_undetermined(model, odd, nothing):
    rows = model.identify(odd).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [3, 4, 5, None, -7]
    assert {row.lang_pred for row in rows if row.doc_id in (1, 2)} == {"en"}
    assert model.identify(nothing).isEmpty()


def test_filter_keeps_high_confidence_rows_unchanged(model, odd):
    filtered_docs = model.keep_identified(odd.filter("doc_id < 6"))
    assert row_multiset(filtered_docs) == row_multiset(odd.filter("doc_id IN (1, 2)"))


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark, odd):
    model = LanguageModel.fit(documents(spark, UNUSABLE_ROWS, "lang string"))
    assert row_multiset(model.identify(odd), "lang_pred", "score") == {
        ("und", 0.0): len(EDGE_CASE_ROWS)
    }
    assert model.keep_identified(odd).count() == len(EDGE_CASE_ROWS) - 5


def test_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(
        documents(spark, [(1, "so", "nl"), (2, "so", "de")], "lang string")
    )
    assert model.predict(["so"]) == [
        ("de", pytest.approx(0.5 * 11**2 / (11**2 + 1), rel=1e-4))
    ]


def test_held_out_accuracy_is_at_least_99_percent(spark, data_dir, sample):
    report = document_languages(spark, data_dir("sf0.01"))
    rows = report.join(sample("documents", "sf0.01").drop("text"), "doc_id").collect()
    assert all(row.held_out == plain.held_out(row.doc_id, 3) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_filter_rejects_unseen_scripts_but_keeps_out_of_domain_text(spark, sample):
    model = LanguageModel.fit(sample("documents"))
    texts = [
        PROSE,
        "Это выдуманный текст на русском языке.",
        "这是一段编造的中文文字。",
    ]
    assert row_multiset(
        model.keep_identified(documents(spark, list(enumerate(texts)))), "text"
    ) == {(PROSE,): 1}
    assert (
        model.keep_identified(sample("documents")).count()
        == sample("documents").count()
    )
