"""Jobs for CSV results: rank genres, import legacy results and export counts."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.functions.times import period_start
from playcounts.operators.counting import CHART_SIZE, merge_partials, top_genres
from playcounts.schemas import COUNT_FIELDS, COUNT_KEY, COUNT_SCHEMA
from playcounts.sources.results import DAMAGED, HEADER, OK, read_result_files
from playcounts.storage.files import file_reader, file_writer
from playcounts.storage.folders import write_once
from playcounts.storage.scratch import materialize_and_sum

log = logging.getLogger(__name__)


class Analysis(NamedTuple):
    ranking: DataFrame
    damaged_records: int


def analyze_results(
    spark: SparkSession, results_path: str, top_n: int = CHART_SIZE
) -> Analysis:
    """Rank genres by play count in the CSV results at ``results_path``."""
    return analyze_records(read_result_files(spark, results_path), top_n)


def analyze_records(records: DataFrame, top_n: int = CHART_SIZE) -> Analysis:
    """Rank genres in result records with a ``status`` column, and count malformed records."""
    totals = records.groupBy("status", "genre").agg(
        F.sum("count").alias("total_plays"), F.count("*").alias("records")
    )
    is_damaged = F.col("status") == DAMAGED
    totals, n_damaged = materialize_and_sum(
        totals, F.when(is_damaged, F.col("records"))
    )
    log.log(
        logging.WARNING if n_damaged else logging.INFO,
        "Damaged result records: %d",
        n_damaged,
    )
    return Analysis(top_genres(totals.filter(F.col("status") == OK), top_n), n_damaged)


def audit_files(records: DataFrame, file_col: str = "file") -> DataFrame:
    """Count valid, malformed and duplicate result records per file. Requires a ``status`` column.

    High ``repeated_plays`` suggests that a restart re-appended records, which the analysis
    double-counts. A few identical records can also occur by chance.
    """
    counts = records.groupBy(file_col, "status", *COUNT_FIELDS).agg(
        F.count("*").alias("copies")
    )

    def sum_for_status(status: str, value: Column) -> Column:
        return F.sum(F.when(F.col("status") == status, value).otherwise(0))

    copies = F.col("copies")
    duplicates = F.col("copies") - 1
    return counts.groupBy(file_col).agg(
        *(
            sum_for_status(status, copies).alias(f"{status}_records")
            for status in (OK, HEADER, DAMAGED)
        ),
        sum_for_status(OK, duplicates).alias("repeated_records"),
        sum_for_status(OK, copies * F.col("count")).alias("plays"),
        sum_for_status(OK, duplicates * F.col("count")).alias("repeated_plays"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def import_result_files(
    spark: SparkSession, results_path: str, output_path: str
) -> DataFrame:
    """Run ``import_results`` on CSV files. ``line_no`` is the record number within each file."""
    return import_results(
        read_result_files(spark, results_path, numbered=True), output_path
    )


def import_results(records: DataFrame, output_path: str) -> DataFrame:
    """Write result records to a new directory partitioned by ``status``, and return them.

    In a single pass, valid records are written as typed columns to ``status=ok``, and the rest
    with their raw text to ``status=damaged`` and ``status=header``. Lineage columns, such as file
    and line number, are kept in all three partitions.
    """
    raw_text = F.when(F.col("status") != OK, F.col("line"))
    lineage_cols = records.drop("line", "status", *COUNT_FIELDS).columns
    written = write_once(records.withColumn("line", raw_text), output_path, "status")
    return written.select(*lineage_cols, "status", *COUNT_FIELDS)


def export_counts(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Merge counts and write them to a new directory as CSV, with a header in each file.

    ``single_file`` produces one file sorted by time. The counts are still merged in parallel; only
    the merged rows pass through the single write task.
    """
    truncated_bounds = {
        bound: period_start(bound, 1) for bound in ("window_start", "window_end")
    }
    merged = merge_partials(counts.withColumns(truncated_bounds))
    if single_file:
        sorted_counts = merged.repartition(1).sortWithinPartitions(*COUNT_KEY)
        file_writer(sorted_counts, "csv").option("maxRecordsPerFile", 0).save(path)
    else:
        file_writer(merged, "csv").save(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Losslessly read back CSV counts written by ``export_counts`` or a streaming count job."""
    return file_reader(spark, "csv", COUNT_SCHEMA).load(path).select(*COUNT_FIELDS)
