"""Detect and remove documents that contain benchmark text, using only Spark SQL.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
A benchmark has `item_id` and `text` columns. Each item is split into sliding windows of
`window_words` words; a shorter item yields one window, and an item with no words yields none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.corpus import ascii_lower, document_key
from clicktide.llm.phrase_index import PositionalIndex
from clicktide.operators.joins import join_lookup, broadcast_if_few_rows
from clicktide.storage.scratch import materialize, create_scratch_folder

WINDOW_WORDS = 10
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def index_documents(documents: DataFrame, path: str | None = None) -> PositionalIndex:
    """Build a positional index of the documents. Pass `path` to reuse it for later benchmarks."""
    words = _tokenize(ascii_lower(F.col("text"))).alias("words")
    texts = documents.select(document_key(documents).alias("document_key"), words)
    return PositionalIndex.build(
        texts, path or create_scratch_folder(texts.sparkSession, "index").path
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per window: `item_id` as a string, `words`, and their hash as `phrase`."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        _tokenize(ascii_lower(F.col("text"))).alias("words"),
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "first", window_words).alias("words"))
        .withColumn("phrase", F.xxhash64("words"))
    )


def find_windows(
    index: PositionalIndex, windows: DataFrame, slop: int = 0
) -> DataFrame:
    """Deduplicate the windows and return all their matches from `PositionalIndex.search`."""
    phrases = windows.select("phrase", "words").dropDuplicates(["phrase"])
    return materialize(index.search(phrases, slop), "matches")


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure each input row's overlap with the benchmark. Duplicate rows get identical results.

    Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by exact window matches),
    `items` (sorted ids of the items matched exactly), and `near_items` (items that match only with
    words up to `slop` positions off). A null text has no words, null item ids become '', and an
    empty benchmark matches nothing. Pass `index` to reuse an existing index of these documents.
    """
    windows = build_benchmark_windows(benchmark, window_words)
    matches = find_windows(index or index_documents(documents), windows, slop)
    is_exact = F.col("distance") == 0

    matched_position = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hits = (
        matches.filter(is_exact)
        .select("document_key", matched_position.alias("position"))
        .groupBy("document_key")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    phrase_items = windows.select("phrase", "item_id").distinct()
    best_match = matches.groupBy("document_key", "phrase").agg(
        F.min("distance").alias("distance")
    )
    items = (
        join_lookup(best_match, phrase_items, ["phrase"], "inner")
        .groupBy("document_key")
        .agg(
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("items"),
            F.collect_set("item_id").alias("all_items"),
        )
    )

    word_counts = documents.select(
        "doc_id",
        document_key(documents).alias("document_key"),
        F.size(_tokenize(F.col("text"))).cast("bigint").alias("n_words"),
    )
    return join_lookup(
        word_counts, items.join(hits, "document_key", "left"), ["document_key"]
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        _sorted_or_empty(F.col("items")).alias("items"),
        _sorted_or_empty(F.array_except("all_items", "items")).alias("near_items"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match any benchmark window. Rows with null or empty text are kept."""
    windows = build_benchmark_windows(benchmark, window_words)
    matches = find_windows(index_documents(documents), windows, slop)
    contaminated_keys = materialize(
        matches.select("document_key").distinct(), "quoting"
    )
    join_condition = document_key(documents) == contaminated_keys["document_key"]
    return documents.join(
        broadcast_if_few_rows(contaminated_keys), join_condition, "left_anti"
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def _sorted_or_empty(items: Column) -> Column:
    return F.sort_array(F.coalesce(items, F.array().cast("array<string>")))
