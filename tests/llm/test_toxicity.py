"""Test Kneser-Ney models against hand-computed values and toxicity scores on held-out labels."""

import numpy as np
import pytest

from clicktide.llm.calibration import Calibration
from clicktide.llm.kneser_ney import TwoClassModel, KneserNey, Tally, encode_ngrams
from clicktide.llm.queries import toxicity_scores
from clicktide.llm.toxicity import ToxicityModel
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def count_ngrams(*texts, vocab_size=10):
    return Tally.of(
        encode_ngrams(
            np.concatenate(texts), np.array(list(map(len, texts))), vocab_size
        )
    )


def test_ngrams_do_not_cross_document_boundaries():
    assert encode_ngrams(np.arange(1, 7), np.array([4, 0, 2]), 10).tolist() == [
        1,
        12,
        123,
        234,
        5,
        56,
    ]


def test_probabilities_interpolate_discounted_continuation_counts():
    model = KneserNey(count_ngrams([1, 2, 3], [1, 2, 3], [4, 2, 3], [1, 2, 4]), size=10)
    unigram = (0.25 + 0.75 * 4 * 0.1) / 6
    bigram = (1.25 + 0.75 * 2 * unigram) / 3
    trigram = (1.25 + 0.75 * 2 * bigram) / 3
    actual = model.probabilities(np.array([123, 923, 993]), np.full(10, 0.1))
    assert actual == pytest.approx([trigram, bigram, unigram])


def test_both_classes_yield_valid_distribution_for_every_context():
    two_class_model = TwoClassModel(
        count_ngrams([1, 2, 3, 3], [2]), count_ngrams([4, 4, 4, 1]), size=10
    )
    for model in (two_class_model.positive, two_class_model.negative):
        probabilities = model.probabilities(
            np.arange(1000), two_class_model.shared
        ).reshape(100, 10)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_calibration_pools_adjacent_violators_and_preserves_ranking():
    calibration = Calibration.fit(
        np.arange(4.0), np.array([0, 1, 0, 1]), np.array([1.0, 1, 3, 1])
    )
    probabilities = calibration(np.arange(4.0))
    assert probabilities == pytest.approx([0, 0.25, 0.25, 1], abs=0.01)
    assert (np.diff(probabilities) > 0).all()


def test_detects_unseen_stem_variants_without_overfitting_to_near_duplicates(spark):
    # The toxic terms are synthetic words that share a stem; each occurs only once.
    rng = np.random.default_rng(1)

    def random_text():
        return " ".join(f"w{word}" for word in rng.integers(0, 300, 20))

    texts = [
        f"{random_text()} {f'grump{n}' if n % 5 == 0 else ''} {random_text()}"
        for n in range(300)
    ]
    near_duplicates = [
        f"the kettle is on, you grumpy one, said {number}" for number in range(40)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(340)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    training_df = documents(spark, list(enumerate(texts + near_duplicates)))
    model = ToxicityModel.fit(
        training_df, make_df(spark, LABEL_SCHEMA, labels), examples_per_class=200
    )

    unseen_rows = [
        (-1, f"{random_text()} Grumpiest! {random_text()}"),
        (-2, f"{random_text()} kettle {random_text()}"),
    ]
    scores = model.score(documents(spark, unseen_rows + EDGE_CASE_ROWS)).collect()
    assert len(scores) == len(unseen_rows + EDGE_CASE_ROWS)
    assert [row.doc_id for row in scores if row.score >= 0.7] == [-1]
    assert all(row.score == 0 for row in scores if row.doc_id in (3, 4, 5))


def test_texts_with_words_score_one_half_without_training_data(spark, odd, nothing):
    model = ToxicityModel.fit(nothing, make_df(spark, LABEL_SCHEMA, []))
    assert row_multiset(model.score(odd), "score") == {
        (0.5,): len(EDGE_CASE_ROWS) - 4,
        (0.0,): 4,
    }
    assert model.score(nothing).isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, data_dir, sample
):
    scores_df = toxicity_scores(spark, data_dir("sf0.01"))
    rows = scores_df.join(sample("labels", "sf0.01"), "doc_id").collect()
    assert all(row.held_out == plain.held_out(row.doc_id, 3) for row in rows)
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.8
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.02
    )
