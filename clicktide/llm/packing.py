"""Pack tokenized documents into fixed-length training sequences with minimal splitting."""

import os
import zlib
from collections import defaultdict
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicktide.llm.batches import Batches, map_batches, slice_texts
from clicktide.llm.corpus import sanitize_text
from clicktide.llm.tokens import load_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Target text size per packing task. Each task leaves roughly one sequence half empty.
SHARD_BYTES = 32 * 1024 * 1024

# Text size per encoder call. Larger chunks have a higher share of repeated words.
ENCODE_BYTES = 4 * 1024 * 1024

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.list_(pa.int32()),
    }
)


class SumOfSquaresPacker:
    """Online bin packing using the sum-of-squares algorithm (Csirik et al., 2006).

    Let `N(g)` be the number of open bins with gap (remaining capacity) `g`. Each item is placed to
    minimize the sum of `N(g)` squared. This keeps many gap sizes available, so later items can fit
    exactly. Ties go to the smallest gap, and a new bin is opened only when no open bin has room.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self._counts = np.zeros(capacity, np.int64)
        self._bins_by_gap = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Pack an item of size 1 to `capacity` and return its bin index and offset in that bin."""
        gaps = np.flatnonzero(self._counts[size:]) + size
        if len(gaps):
            cost_increase = np.where(gaps > size, 2 * self._counts[gaps - size] + 1, 0)
            cost_decrease = 2 * self._counts[gaps] - 1
            gap = int(gaps[np.argmin(cost_increase - cost_decrease)])
            bin_index = self._bins_by_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, bin_index = self.capacity, self.bins
            self.bins += 1
        if gap > size:
            self._counts[gap - size] += 1
            self._bins_by_gap[gap - size].append(bin_index)
        return bin_index, self.capacity - gap


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and bin-pack them into sequences.

    Only documents longer than a sequence are split, and every piece after the first fills a whole
    sequence. Returns one row per piece: `doc_id`, the `piece` index, its `start` in the document,
    `length`, the CRC-32 of its little-endian token ids, the `ids` if `with_ids` is set, its
    `sequence_id`, and its `offset` in that sequence. Null or empty text yields only the end id.
    Duplicate rows are packed separately, null ids are kept, and empty input returns no rows.

    Pieces are repartitioned round-robin into shards regardless of their source, and each shard is
    packed in descending length order. The tokenizer defaults to `DEFAULT_TOKENIZER` in
    `$TOKENIZER_DIR`.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    pieces = map_batches(
        texts,
        lambda batches: _cut(
            batches, tokenizer_broadcast.value, sequence_tokens, end_id, with_ids
        ),
        from_arrow_schema(PIECE_SCHEMA),
    )

    (total_bytes,) = documents.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))) + F.count("*")
    ).first()
    shards = (
        pieces.repartition(total_bytes // shard_bytes + 1)
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .withColumn(
            "sequence_id", F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
        )
        .withColumn("offset", F.lit(0).cast("bigint"))
    )
    packed = map_batches(
        shards, partial(_place, capacity=sequence_tokens), shards.schema
    )
    return packed if with_ids else packed.drop("ids")


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _cut(
    batches: Batches, tokenizer_json: str, capacity: int, end_id: int, with_ids: bool
) -> Batches:
    encode = load_encoder(tokenizer_json)
    for batch in batches:
        for chunk in slice_texts(batch["text"], ENCODE_BYTES):
            rows, pieces = batch[chunk], []
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), encode(rows["text"]), strict=True
            ):
                terminated_ids = np.append(ids, end_id).astype("<i4")
                bounds = [0, *reversed(range(len(terminated_ids), 0, -capacity))]
                for piece_index, (start, end) in enumerate(pairwise(bounds)):
                    piece = terminated_ids[start:end]
                    output_ids = piece if with_ids else None
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            zlib.crc32(piece),
                            output_ids,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(PIECE_SCHEMA))
            )


def _place(batches: Batches, capacity: int) -> Batches:
    """Add each piece's bin index to the shard's base `sequence_id` and set its `offset`."""
    packer = SumOfSquaresPacker(capacity)
    for batch in batches:
        bin_indices, offsets = np.transpose(
            [packer.place(size) for size in batch["length"].to_pylist()]
        )
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        assignments = {
            "sequence_id": batch["sequence_id"].to_numpy() + bin_indices,
            "offset": offsets,
        }
        yield pa.record_batch(columns | assignments)
