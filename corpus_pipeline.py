"""From raw documents to packed training sequences, with the operators of `clicktide.llm`.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the corpus tables, and
works on all that the stage before it kept. All but the last return the columns they were given,
extra ones included, and every stage turns an empty table into an empty table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from clicktide.llm.corpus import read_table
from clicktide.llm.decontamination import drop_contaminated
from clicktide.llm.language import LanguageModel
from clicktide.llm.packing import pack_documents
from clicktide.llm.pii import redact_personal_data
from clicktide.llm.simhash import drop_near_duplicates
from clicktide.session import build_session
from clicktide.storage.scratch import materialize, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's languages with probability above 0.5.

    The model is trained on rows with a `lang` label and classifies every row by its text alone.
    Null texts and texts without letters are dropped; if no row is labelled, all others are kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster: the one with the lowest id, nulls last."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram, or an entire shorter item, from `benchmark`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row per document chunk, with its token ids and position in a 2048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, and delete its intermediate tables afterwards."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds the documents and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
