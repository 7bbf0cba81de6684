"""Apply Python functions to Arrow batches of text, a few megabytes at a time.

Intermediate arrays are many times larger than the input text. Slicing each batch by bytes keeps
worker memory proportional to `SLICE_BYTES` or the longest single text, whichever is larger.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from clicktide.llm.corpus import sanitize_text
from clicktide.storage.shipping import ship_package

SLICE_BYTES = 512 * 1024

# A batch is copied several times in transfer to Python, so Spark's 64 MB default is too large.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

Batches = Iterator[pa.RecordBatch]


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices whose `sizes` sum to about `target_size`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def map_texts(
    spark: SparkSession, batch_fn: Callable[[list[str]], Iterable], result_type: str
) -> Column:
    """Apply `batch_fn` to the `text` column as an Arrow UDF, passing nulls as empty strings.

    `batch_fn` takes a list of texts and returns one value per text, using tuples for structs.
    """
    _configure_session(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_slices(texts: pa.Array) -> pa.Array:
        results = (
            batch_fn(texts[row_slice].to_pylist()) for row_slice in slice_texts(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(values), arrow_type) for values in results]
        )

    return F.arrow_udf(map_slices, spark_type)(sanitize_text())


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, making this package available on the executors."""
    _configure_session(df.sparkSession)

    def transform_and_release_memory(batches: Batches) -> Batches:
        yield from transform(batches)
        # The worker is reused by later stages and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_and_release_memory, schema)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
