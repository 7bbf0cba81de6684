"""Count the keys of a corpus, such as words or byte n-grams, and sum per-key values by document.

The key table grows with the corpus, so it cannot be broadcast, and its keys are far too skewed for
a plain join. A bounded number of the most frequent keys are broadcast and summed map-side. Only the
remaining occurrences go through a join, which then has no hot keys. The broadcast cutoff does not
affect the sums.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import Batches, map_batches, slice_texts
from clicktide.llm.corpus import document_key, sanitize_text
from clicktide.storage.scratch import materialize

BROADCAST_KEYS = 500_000
BROADCAST_KEY_BYTES = 32
SLICE_BYTES = 2 * 1024 * 1024

# Splits each text into a non-empty list of keys.
Splitter = Callable[[pa.Array], pa.ListArray]


def count_keys(documents: DataFrame, split: Splitter, key_type: str) -> DataFrame:
    """Return each distinct `key` in the document texts with its occurrence `count`."""
    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = map_batches(
        texts, partial(_count, split=split), f"key {key_type}, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count(batches: Batches, split: Splitter) -> Batches:
    for batch in batches:
        texts = batch["text"]
        chunk_counts = [
            pc.value_counts(split(texts[chunk]).flatten())
            for chunk in slice_texts(texts, SLICE_BYTES)
        ]
        table = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
        merged = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from merged.rename_columns(["key", "count"]).to_batches()


def sum_over_keys(
    documents: DataFrame,
    split: Splitter,
    lookup_table: DataFrame,
    values: Sequence[str],
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Sum the `values` columns of `lookup_table` over the keys of each document.

    Returns `doc_id`, `document_key`, `n_keys` and the sums for each input row. `lookup_table` must
    have unique keys, their `count`, and the `values` as doubles. It is scanned several times. Keys
    missing from it contribute zero.
    """
    frequent = (
        _select_frequent_keys(lookup_table, max_broadcast_keys)
        .select("key", *values)
        .toArrow()
    )
    frequent_broadcast = documents.sparkSession.sparkContext.broadcast(
        frequent.combine_chunks()
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        document_key(documents).alias("document_key"),
        sanitize_text().alias("text"),
    )
    schema = ", ".join(
        [
            "doc_id bigint, document_key bigint, n_keys bigint",
            f"rare array<{dict(lookup_table.dtypes)['key']}>",
            *(f"{name} double" for name in values),
        ]
    )
    frequent_sums = map_batches(
        texts,
        partial(_sum_over_frequent_keys, split=split, frequent=frequent_broadcast),
        schema,
    )
    frequent_sums = materialize(
        frequent_sums.withColumn("row", F.monotonically_increasing_id()),
        "frequent_sums",
    )

    rare_values = frequent_sums.select("row", F.explode("rare").alias("key")).join(
        lookup_table, "key"
    )
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in values)
    )
    totals = (
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in values
    )
    return frequent_sums.join(rare_sums, "row", "left").select(
        "doc_id", "document_key", "n_keys", *totals
    )


def _select_frequent_keys(lookup_table: DataFrame, max_keys: int) -> DataFrame:
    """Select up to `max_keys` of the most frequent short keys, using a histogram to avoid a sort."""
    short_keys = lookup_table.filter(
        F.octet_length(F.col("key").cast("string")) <= BROADCAST_KEY_BYTES
    )
    count_bucket = F.floor(F.log2("count") * 8)
    cumulative_keys = 0
    for bucket, n_keys in sorted(
        short_keys.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_keys += n_keys
        if cumulative_keys > max_keys:
            return short_keys.filter(count_bucket > bucket)
    return short_keys


def _sum_over_frequent_keys(
    batches: Batches, split: Splitter, frequent: Broadcast
) -> Batches:
    frequent_keys, *value_columns = frequent.value.columns
    # Append a zero so that missing keys, which get index -1, contribute nothing.
    values = [np.append(column.to_numpy(), 0.0) for column in value_columns]
    names = [
        "doc_id",
        "document_key",
        "n_keys",
        "rare",
        *frequent.value.column_names[1:],
    ]
    for batch in batches:
        for chunk in slice_texts(batch["text"], SLICE_BYTES):
            rows = batch[chunk]
            key_lists = split(rows["text"])
            keys = key_lists.flatten()
            lengths = key_lists.value_lengths().to_numpy().astype(np.int64)
            offsets = np.append(0, np.cumsum(lengths))
            key_indices = pc.index_in(keys, frequent_keys).fill_null(-1).to_numpy()
            missing = np.flatnonzero(key_indices < 0)
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), keys.take(missing)
            )
            sums = (
                np.add.reduceat(column[key_indices], offsets[:-1]) for column in values
            )
            yield pa.record_batch(
                [rows["doc_id"], rows["document_key"], lengths, rare_keys, *sums],
                names=names,
            )
