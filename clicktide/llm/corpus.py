"""Corpus table access and column expressions shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(documents: DataFrame) -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of `num_folds`, excluded from training.

    Rows with a null `doc_id` are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
