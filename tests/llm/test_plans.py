import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playcounts.llm import plans
from tests.llm.corpora import get_executed_plan
from tests.support import (
    assert_same_table,
    collect_multiset,
    collect_rows,
    run_duckdb_sql,
)

SQL_BY_PLAN = {
    plans.repeated_passages: plans.REPEATED_PASSAGES_SQL,
    plans.url_verdicts: plans.URL_VERDICTS_SQL,
    plans.exact_duplicate_groups: plans.EXACT_DUPLICATE_GROUPS_SQL,
}
JVM_ONLY_PLANS = (
    plans.chat_perspectives,
    plans.source_mix,
    plans.url_verdicts,
    plans.quality_rule_verdicts,
    plans.exact_duplicate_groups,
)
EXPECTED_SCHEMAS = {
    plans.lattice_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    plans.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    plans.chat_perspectives: "conv_id bigint, part bigint, perspective string, text string",
    plans.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    plans.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    plans.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    plans.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    plans.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    plans.quality_rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, "
    "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
    "kept boolean",
    plans.exact_duplicate_groups: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, "
    "text_sha256 string",
}


@pytest.mark.parametrize("plan", EXPECTED_SCHEMAS, ids=lambda plan: plan.__name__)
def test_schema_physical_plan_and_sql_parity(spark, samples, written_plans, plan):
    result_df = plan(spark, str(samples / "sf0.001"))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(EXPECTED_SCHEMAS[plan])

    physical_plans = "\n".join([*written_plans, get_executed_plan(result_df)])
    assert not re.search("CartesianProduct|NestedLoop", physical_plans)
    assert bool(re.search("Python|InArrow|Pandas", physical_plans)) == (
        plan not in JVM_ONLY_PLANS
    )
    result_table = result_df.toArrow()
    assert result_table.num_rows > 0
    if plan in SQL_BY_PLAN:
        assert_same_table(
            result_table, run_duckdb_sql(SQL_BY_PLAN[plan], samples / "sf0.001")
        )


def test_classifier_is_accurate_on_held_out_documents_without_label_leakage(
    spark, samples, tmp_path
):
    sample_dir = samples / "sf0.01"
    scores_df = plans.quality_scores(spark, str(sample_dir))
    labels_df = plans.read_table(spark, str(sample_dir), "labels")
    confusion_matrix = collect_multiset(
        scores_df.where("held_out").join(labels_df, "doc_id"), "predicted", "quality"
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )

    pq.write_table(
        pq.read_table(sample_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corrupted_labels_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_label.alias("quality")
    )
    corrupted_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_multiset(
        plans.quality_scores(spark, str(tmp_path))
    ) == collect_multiset(scores_df)


def test_quality_rules_keep_high_quality_documents_that_pass_base_checks(
    spark, samples
):
    sample_dir = str(samples / "sf0.01")
    verdicts_df = plans.quality_rule_verdicts(spark, sample_dir)
    for n_words, n_repeat_words, failed in collect_rows(
        verdicts_df, "n_words", "n_repeat_words", "base_failed"
    ):
        assert failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
    labeled_df = verdicts_df.join(
        plans.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labeled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
