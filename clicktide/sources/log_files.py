"""Read log files from a landing directory or from an archive table with one row per upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import join_lookup
from clicktide.session import default_settings, listing_settings
from clicktide.storage.folders import Folder
from clicktide.storage.partitioned import write_partitioned

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINE_END_PATTERN = r"\r\n|\r|\n"


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads by file name, keeping the most recently modified."""
    return uploads.groupBy("file_name").agg(
        F.max("modified_ts").alias("modified_ts"),
        F.max_by("body", "modified_ts").alias("body"),
    )


def split_body_lines(body: Column) -> Column:
    """Split a file's text into an array of lines, stripping any leading byte order mark."""
    text = F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))).otherwise(
        body
    )
    return F.split(text, LINE_END_PATTERN)


def read_log_lines(landing_dir: Folder) -> DataFrame:
    """Read the UTF-8 files in a landing directory as rows of `line` and `file_name`.

    Spark's text reader handles LF, CRLF and CR line endings, strips a byte order mark and splits
    large files across tasks.
    """
    with default_settings(landing_dir.spark, listing_settings(landing_dir.spark)):
        lines = landing_dir.spark.read.schema("line string").text(landing_dir.path)
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.withColumn("file_name", file_name)


def restore_uploads(uploads: DataFrame, landing_dir: Folder) -> DataFrame:
    """Write the latest version of each archived file to a new landing directory and read its lines.

    Spark does not support custom output file names, and some original names may be invalid paths.
    The output is therefore partitioned by a hash of the file name, which serves as the join key
    for restoring the original name on read.
    """
    name_hash = F.concat(F.lit("sha-"), F.sha2("file_name", 256)).alias("upload")
    contents = (
        get_latest_uploads(uploads)
        .filter(F.col("body") != "")
        .select(name_hash, "body")
    )
    write_partitioned(contents, landing_dir, ["upload"], format="text")
    lines = read_log_lines(landing_dir)
    if "upload" not in lines.columns:
        return lines
    name_lookup = uploads.select("file_name", name_hash).distinct()
    return join_lookup(lines.drop("file_name"), name_lookup, ["upload"]).drop("upload")
