"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from clicktide.llm.batches import map_texts
from clicktide.llm.corpus import document_key
from clicktide.llm.hamming import find_spanning_edges
from clicktide.operators.graphs import connected_components
from clicktide.operators.joins import join_lookup_salted
from clicktide.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle is
    treated as a single shingle, and text with no words has a fingerprint of zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance `max_distance`.

    Returns one row per input row, including duplicates: `doc_id`, `document_key`, the bigint
    `fingerprint`, the group's minimum id as `component_id`, and a `keeper` flag marking the group's
    canonical document. Null and empty texts share fingerprint zero. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Ties between different texts with
    the minimum id are broken by `document_key`. Empty input returns no rows.
    """
    fingerprint = map_texts(
        documents.sparkSession,
        lambda texts: (simhash(text, shingle_words) for text in texts),
        "bigint",
    )
    fingerprints = documents.select(
        "doc_id",
        document_key(documents).alias("document_key"),
        fingerprint.alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")

    # Deduplicate fingerprints first, so exact duplicates add nothing to the search cost.
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "document_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    # Use sort-merge joins: these lookups grow with the corpus, and as hash tables they take many
    # times their on-disk size.
    components = components.withColumnRenamed("node", "fingerprint").hint("merge")
    clustered = materialize(
        distinct_fingerprints.join(components, "fingerprint"), "linked"
    )

    canonical_by_component = (
        clustered.groupBy("component").agg(F.min("first").alias("leader")).hint("merge")
    )
    members = clustered.drop("first").hint("merge")
    members_with_canonical = join_lookup_salted(
        members, canonical_by_component, ["component"], spread_by=["fingerprint"]
    )
    canonical_by_fingerprint = distinct_fingerprints.join(
        members_with_canonical.hint("merge"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    return join_lookup_salted(
        fingerprints.hint("merge"),
        canonical_by_fingerprint,
        ["fingerprint"],
        spread_by=["document_key"],
    ).select(
        *fingerprints.columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader.document_key") == F.col("document_key")).alias("keeper"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each group's canonical document with all columns, deduplicated by id and text."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    canonical_keys = groups.filter("keeper").select("document_key").distinct()
    keyed_documents = documents.select(
        document_key(documents).alias("document_key"), F.struct("*").alias("document")
    )
    deduplicated = keyed_documents.dropDuplicates(["document_key"])
    return deduplicated.join(
        canonical_keys.hint("merge"), "document_key", "left_semi"
    ).select("document.*")
