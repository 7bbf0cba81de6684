"""Read the state of a streaming aggregation directly from its checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.storage.folders import Folder


def read_state(checkpoint: Folder, agg_schema: StructType) -> DataFrame:
    """Return an aggregation's state store rows as of the last committed batch.

    `agg_schema` lists the grouping keys, followed by aggregates whose buffer equals their final
    value, such as counts, minima, maxima and sketches.
    """
    state = checkpoint.spark.read.format("statestore").load(checkpoint.path)
    # Session window state repeats the key in the value struct; time window state does not.
    num_value_fields = len(state.schema["value"].dataType)
    struct_fields = {
        "key": agg_schema.fields[:-num_value_fields],
        "value": agg_schema.fields[-num_value_fields:],
    }
    struct_cols = {
        name: F.col(name).cast(StructType(fields).toNullable())
        for name, fields in struct_fields.items()
        if fields
    }
    return state.withColumns(struct_cols).select(*(f"{name}.*" for name in struct_cols))
