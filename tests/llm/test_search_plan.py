"""Near-duplicate search must not broadcast any data that scales with corpus size."""

import re

from pyspark.sql import functions as F

from clicktide.llm.hamming import find_spanning_edges
from clicktide.llm.simhash import drop_near_duplicates
from clicktide.storage.scratch import materialize


def test_probes_are_not_broadcast_even_for_small_fingerprint_file(spark, capsys):
    fingerprints_df = materialize(
        spark.range(100).select(F.xxhash64("id").alias("fingerprint")), "prints"
    )
    find_spanning_edges(fingerprints_df, max_distance=3).explain()
    assert not re.search("BroadcastHashJoin .* Inner", capsys.readouterr().out)


def test_deduplication_semi_join_is_not_broadcast(odd, capsys):
    deduplicated_df = drop_near_duplicates(odd)
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert not re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)
