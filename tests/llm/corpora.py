"""Small test corpora. All texts, including any PII in them, are synthetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# The operators' internal column names. Added to every corpus as strings to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "document_key",
        "fingerprint",
        "score",
        "words",
        "row",
        "cleaned",
        "document",
        "guess",
    ),
    *(
        "key",
        "count",
        "spans",
        "anchors",
        "label",
        "toxic",
        "length",
        "findings",
        "_salt",
        "a.b",
    ),
)

PROSE = (
    "The quick brown fox jumps over the lazy dog and runs far away from the old farm"
)
LONG_TEXT = " ".join(f"word{i * i % 9973}" for i in range(80_000))

EDGE_CASE_ROWS = [
    (1, PROSE),
    (1, PROSE),
    (2, PROSE.upper()),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c "),
    (6, "Één"),
    (6, "Ünïcode ÀÉ 日本語のテキスト 😀 İstanbul \x00 end"),
    (None, "two words"),
    (None, None),
    (-7, "1234 5678 !!!"),
    (2**62, LONG_TEXT),
    (9, "spam " * 300),
]


def documents(spark: SparkSession, rows, extra_columns: str = "") -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and any `extra_columns`, plus `CONFLICTING_COLUMNS`."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_columns]))
    return (
        make_df(spark, schema, rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    )
