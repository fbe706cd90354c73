import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playcounts.operators import frequent, ranking
from playcounts.operators.lookup import Lookup
from playcounts.session import temporary_settings
from tests.support import collect_multiset, create_df, collect_rows

SKEWED_KEYS = [*["hot"] * 100, *map(str, range(60)), None, None]

# Prevent Spark from broadcasting tables and coalescing partitions just because test data is small.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_row_numbers_are_consecutive_across_gaps_and_block_boundaries(spark):
    offsets = sorted(
        [*random.Random(6).sample(range(-500, 500), 200), 2**62, 2**62 + 1]
    )
    rows = [(group, offset) for offset in offsets for group in "ab"]
    numbered_df = ranking.with_row_number(
        create_df(spark, rows, "group STRING, offset BIGINT"),
        "offset",
        ["group"],
        block_size=16,
    )
    assert collect_multiset(numbered_df) == Counter(
        (*row, offsets.index(row[1])) for row in rows
    )


def test_ties_share_a_rank(spark):
    counts_df = create_df(spark, [(5,), (0,), (5,), (10,)], "plays BIGINT")
    ranked_rows = sorted(
        collect_rows(ranking.with_rank_and_share(counts_df, "plays"), "rank", "share")
    )
    assert ranked_rows == [(1, 0.5), (2, 0.25), (2, 0.25), (4, 0)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join(spark, at_either_size, how):
    df = create_df(spark, [(key,) for key in SKEWED_KEYS], "key STRING")
    lookup_df = df.filter(~F.col("key").endswith("7")).groupBy("key").count()
    assert collect_multiset(
        Lookup(lookup_df, "key", "count").join(df, how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    df = spark.range(24_000, numPartitions=48).select(join_key)
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = Lookup(df.dropna().groupBy("key").count(), "key", "count").join(
            df, "left"
        )
        rows_per_task = collect_multiset(joined_df, F.spark_partition_id())
    assert rows_per_task.total() == 24_000
    assert max(rows_per_task.values()) < 2 * 24_000 / 8


def test_pinned_join_shuffles_only_lookup_side(spark, as_if_large):
    df = create_df(spark, [(key,) for key in SKEWED_KEYS], "key STRING").dropna()
    lookup = Lookup(df.groupBy("key").count(), "key", "count")
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF), lookup.pin(
        df
    ) as join:
        for _ in range(2):
            joined_df = join(lookup.table)
            assert collect_multiset(joined_df)["hot", 100] == 100
        plan = join(lookup.table)._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"hashpartitioning\(key.*salt.*ENSURE_REQUIREMENTS", plan)) == 1
    )


def test_lookup_rejects_table_with_unknown_broadcast_size(spark):
    lookup_df = spark.range(1).withColumn("tracks", F.array(F.lit("t1")))
    with pytest.raises(ValueError, match="cannot be checked"):
        Lookup(lookup_df, "id", "id")


def test_only_keys_above_row_threshold_are_hot(spark, monkeypatch):
    df = create_df(spark, [(key,) for key in SKEWED_KEYS], "key STRING")
    assert frequent.split_hot_keys(df, "key")[1] is None
    monkeypatch.setattr(frequent, "HOT_KEY_ROWS", 99)
    regular_df, hot_df = frequent.split_hot_keys(df, "key")
    assert collect_multiset(hot_df) == {("hot",): 100}
    assert collect_multiset(regular_df) + collect_multiset(hot_df) == collect_multiset(
        df
    )
