"""A distributed positional inverted index with phrase and proximity search, in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.bloom import possibly_in
from clicktide.operators.joins import broadcast_if_few_rows
from clicktide.storage.scratch import materialize

POSTING_SCHEMA = "term bigint, document_key bigint, position int"

# Join on position blocks to limit fan-out when a word is repeated throughout a document.
BLOCK_BITS = 5

# Small row groups limit writer buffer size and let selective searches skip unrelated row groups.
ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index with one posting (`term`, `document_key`, `position`) per word occurrence.

    A term is the 64-bit hash of a word. The index is sharded by document: each file holds the
    postings for a subset of documents, sorted by term. Building it requires no shuffle, and even
    the most frequent term's posting list is distributed evenly across files.
    """

    postings: DataFrame

    @classmethod
    def build(cls, texts: DataFrame, path: str) -> "PositionalIndex":
        """Index rows with a `document_key` and a `words` array, writing to a new directory."""
        words = texts.select(
            "document_key", F.posexplode_outer("words").alias("position", "word")
        )
        postings = words.filter(F.col("position").isNotNull()).select(
            F.xxhash64("word").alias("term"), "document_key", "position"
        )
        writer = postings.sortWithinPartitions("term").write
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.schema(POSTING_SCHEMA).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, rows with a unique bigint `phrase` and a `words` array.

        Returns `phrase`, its `length`, `document_key`, the `start` position, and `distance`.
        Each occurrence of a phrase's rarest word determines the expected positions of the others.
        The phrase matches if every word is within `slop` of its expected position. `distance` is
        the maximum deviation, which is zero for an exact match.

        Candidates come from the rarest word's posting list, and the second rarest prunes nearly
        all false positives. The long posting lists of common words are then joined only for the
        remaining documents.
        """
        slots = self._ranked_slots(phrases)
        rank, length = F.col("rank"), F.col("length")
        start = (F.col("position") - F.col("offset")).alias("start")
        rarest_slots = slots.filter(rank == 1)
        matches = (
            _filter_postings(self.postings, rarest_slots, "term")
            .join(broadcast_if_few_rows(rarest_slots), "term")
            .select(
                "phrase", "length", "document_key", start, F.lit(0).alias("distance")
            )
            .distinct()
        )
        # Phrases too short for a step recheck their last-ranked word so they are not dropped.
        second_rarest_slots = slots.filter(rank == F.least(length, F.lit(2)))
        matches = self._intersect(matches, second_rarest_slots, F.lit(1), slop)
        remaining_slots = slots.filter(rank >= F.least(length, F.lit(3)))
        return self._intersect(
            matches, remaining_slots, F.greatest(length - 2, F.lit(1)), slop
        )

    def _ranked_slots(self, phrases: DataFrame) -> DataFrame:
        """Return one slot per phrase word with its `offset`, `term` and `rank` (rarest first)."""
        words = F.posexplode("words").alias("offset", "term")
        slots = phrases.select("phrase", F.size("words").alias("length"), words)
        slots = materialize(slots.withColumn("term", F.xxhash64("term")), "slots")
        frequencies = (
            _filter_postings(self.postings, slots, "term").groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked = slots.join(frequencies, "term", "left").withColumn(
            "rank", F.row_number().over(frequency_window)
        )
        return materialize(ranked.drop("count"), "ranked_slots")

    def _intersect(
        self,
        candidates: DataFrame,
        slots: DataFrame,
        slots_per_phrase: Column,
        slop: int,
    ) -> DataFrame:
        """Keep candidates that have a posting within `slop` of each slot's expected position."""
        candidates = materialize(candidates, "candidates")
        expected_position = F.col("start") + F.col("offset")
        blocks = F.sequence(
            _block(expected_position - slop), _block(expected_position + slop)
        )
        probes = candidates.join(
            broadcast_if_few_rows(slots.select("phrase", "offset", "term")), "phrase"
        ).withColumn("block", F.explode(blocks))
        postings = possibly_in(
            _filter_postings(self.postings, slots, "term"), candidates, "document_key"
        )
        postings = postings.withColumn("block", _block(F.col("position")))

        deviation = F.abs(F.col("position") - expected_position)
        hits = probes.join(postings, ["document_key", "term", "block"]).filter(
            deviation <= slop
        )
        match_keys = ["phrase", "length", "document_key", "start"]
        return (
            hits.groupBy(*match_keys, "offset")
            .agg(F.min(F.greatest("distance", deviation)).alias("distance"))
            .groupBy(*match_keys)
            .agg(F.max("distance").alias("distance"), F.count("*").alias("filled"))
            .filter(F.col("filled") == slots_per_phrase)
            .drop("filled")
        )


def _block(position: Column) -> Column:
    return F.shiftright(position, BLOCK_BITS)


def _filter_postings(
    postings: DataFrame, filter_keys: DataFrame, join_key: str
) -> DataFrame:
    """Return the postings whose `join_key` value appears in `filter_keys`."""
    distinct_keys = materialize(filter_keys.select(join_key).distinct(), "wanted")
    return postings.join(broadcast_if_few_rows(distinct_keys), join_key, "left_semi")
