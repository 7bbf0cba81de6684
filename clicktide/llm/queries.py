"""Predefined reports, each running one operator over the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.captures import archive_pages, read_page_catalog
from clicktide.llm.context_tree import ContextTree
from clicktide.llm.corpus import held_out, read_table
from clicktide.llm.decontamination import measure_contamination
from clicktide.llm.language import LanguageModel
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.packing import pack_documents
from clicktide.llm.pii import find_personal_data
from clicktide.llm.simhash import group_near_duplicates
from clicktide.llm.toxicity import ToxicityModel
from clicktide.llm.unigram import UnigramModel
from clicktide.operators.joins import join_lookup
from clicktide.storage.scratch import create_scratch_folder

CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_THRESHOLD = 0.7
NEAR_QUOTE_SLOP = 2
COUNTED_KINDS = ("email", "ip", "card", "phone")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context tree and a word unigram baseline.

    Both models are trained on the 80% of documents that are not `held_out`.
    """
    documents = read_table(spark, data_dir, "documents")
    train_documents = documents.filter(~held_out(LANGUAGE_MODEL_FOLDS))
    unigram_model = UnigramModel.fit(train_documents)
    baseline_scores = unigram_model.score(documents).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = (
        ContextTree.fit(train_documents, normalize=True)
        .score(documents)
        .groupBy("document_key")
    )
    tree_scores = tree_scores.agg(
        F.min("log10_probability").alias("score"),
        F.min("bits_per_byte").alias("bits_per_byte"),
    )
    return join_lookup(baseline_scores, tree_scores, ["document_key"]).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as `kind:start:end`, plus counts and a hash for `COUNTED_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels that are not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))
    return (
        ToxicityModel.fit(documents, labels)
        .score(documents)
        .select(
            "doc_id",
            held_out(CLASSIFIER_FOLDS).alias("held_out"),
            "score",
            (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "log_ratio",
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched words, exact and near item matches."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return measure_contamination(documents, benchmark, slop=NEAR_QUOTE_SLOP).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on documents that are not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.filter(~held_out(CLASSIFIER_FOLDS)))
    return model.identify(documents).select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives and return the catalog read back from them."""
    archive_dir = create_scratch_folder(spark, "archives").path
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_page_catalog(spark, archive_dir)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, strictest terms, all licenses and JSON findings."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    license_names = F.array_join(
        F.sort_array(F.array_distinct("findings.license")), ","
    )
    return scanned.withColumns(
        {"licenses": license_names, "findings": F.to_json("findings")}
    )
