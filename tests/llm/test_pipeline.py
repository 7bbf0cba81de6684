"""Test each corpus pipeline stage. The injected documents and their email address are synthetic."""

import pytest

import corpus_pipeline
from clicktide.storage.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import make_df

QUESTION = "How many of the brown foxes ran over the old dog on the farm that day"
STORY = " ".join(f"the fox {i} runs over the farm" for i in range(400))

PLANTED_ROWS = [
    (20, STORY),
    (21, f"{STORY} again"),
    (22, f"They asked: {QUESTION.upper()}? Nobody knew."),
    (23, "Write to the old fox at fox@farm.example.org from far away"),
]


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = make_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_its_target_rows(spark, tables):
    rows = [
        (doc_id, text, "en" if doc_id != 9 else None, text and len(text) or 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [(doc_id, text, "en", len(text)) for doc_id, text in PLANTED_ROWS]
    docs = documents(spark, rows, "lang string, n_chars bigint")
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, tables), name)
        results[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id or 0 for row in results[stage_name])

    assert get_doc_ids("language_id") == [0, 1, 1, 2, 6, 6, 9, 20, 21, 22, 23, 2**62]
    assert get_doc_ids("near_dedup") == [0, 1, 6, 6, 9, 20, 22, 23, 2**62]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("pii")
        == [0, 1, 6, 6, 9, 20, 23, 2**62]
    )
    (redacted,) = set(results["pii"]) - set(results["decontamination"])
    assert redacted.text == "Write to the old fox at [EMAIL] from far away"
    assert redacted.n_chars == len(redacted.text)
    assert sorted(
        row.doc_id or 0 for row in results["packing"] if row.piece == 0
    ) == get_doc_ids("pii")


def test_empty_corpus_passes_through_all_stages(spark, tables):
    documents(spark, [], "lang string").write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).isEmpty()
