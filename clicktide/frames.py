"""General-purpose DataFrame helpers."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame], DataFrame]


def as_is(rows: DataFrame) -> DataFrame:
    return rows


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def both_ways(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with `left` and `right` swapped."""
    swapped = F.struct(F.col(right).alias(left), F.col(left).alias(right))
    other_columns = (name for name in pairs.columns if name not in (left, right))
    return pairs.select(
        F.inline(F.array(F.struct(left, right), swapped)), *other_columns
    )


def to_undirected_edges(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return distinct undirected edges, without self-loops and with the smaller value in `left`."""
    edges_df = pairs.select(
        F.least(left, right).alias(left), F.greatest(left, right).alias(right)
    )
    return edges_df.filter(F.col(left) != F.col(right)).distinct()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)
