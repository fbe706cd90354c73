from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from playcounts.llm.rows import (
    join_salted,
    row_key,
    replicate_documents,
    with_prefix_sum,
)
from playcounts.session import temporary_settings
from tests.llm.corpora import make_documents_df, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark):
    return spark.range(4_000).selectExpr("id AS row_id", "id < 3990 AS key")


def max_partition_size(df):
    return max(collect_multiset(df.select(F.spark_partition_id())).values())


def test_salted_join_distributes_hot_key_across_partitions(spark):
    lookup_df = create_df(
        spark, [(True, "hot"), (False, "rare")], "key BOOLEAN, name STRING"
    )
    with temporary_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = join_salted(make_skewed_df(spark), lookup_df, "key")
        assert collect_multiset(joined_df, "name") == Counter(
            {("hot",): 3_990, ("rare",): 10}
        )
        assert max_partition_size(joined_df) < 1_000


def test_replicates_heavily_duplicated_rows_without_partition_skew(spark):
    row_counts = {1: 2_001, 2: 17, 3: 16, None: 32, 5: 1}
    rows = [
        (doc_id, "text", "web")
        for doc_id, count in row_counts.items()
        for _ in range(count)
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    with temporary_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        replicated_df = replicate_documents(
            documents, documents.select(row_key(documents)), F.lit(2)
        )
        assert replicated_df.dtypes == documents.dtypes
        assert collect_multiset(replicated_df, "doc_id", "text", "source") == Counter(
            rows * 2
        )
        assert max_partition_size(replicated_df) < 1_000


def test_prefix_sum_on_hot_key_is_exact_without_partition_skew(spark):
    with temporary_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        result_df = with_prefix_sum(
            make_skewed_df(spark), F.col("row_id"), per="key", order=["row_id"]
        )
        expected = [0, *accumulate(range(3_989)), 0, *accumulate(range(3_990, 3_999))]
        assert sorted(collect_rows(result_df, "row_id", "sum_before")) == list(
            enumerate(expected)
        )
        assert max_partition_size(result_df) < 1_000
