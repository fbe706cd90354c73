"""Read raw records from CSV files of any size, including records with multiline quoted fields.

Spark's ``multiLine`` reader uses one task per file, and an unterminated quote consumes subsequent
records. This module reads files as splittable text instead. Nearly all lines are complete records
and pass through unchanged. Only the remaining lines, called fragments, are shuffled for reassembly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcounts.functions.times import floor_div
from playcounts.operators.lookup import Lookup
from playcounts.storage.scratch import materialize, materialize_and_sum

# A quote still open after this many lines is treated as truncated; its lines stay separate records.
MAX_RECORD_LINES = 10_000

_LINES_PER_BLOCK = 100 * MAX_RECORD_LINES
_SPLIT_KEY = ["file", "split"]
_LINE_COLUMNS = [*_SPLIT_KEY, "mark", "line"]


@dataclass(frozen=True)
class RecordPatterns:
    """Regex patterns for the start of a record and the text after its last quoted field."""

    start: str
    end: str

    def begins(self) -> Column:
        return F.col("line").rlike(rf"\A(?:{self.start})")

    def ends(self) -> Column:
        """Check whether the line could end a well-formed record whose quote opened earlier."""
        return F.col("line").rlike(rf'\A(?:[^"]++|"")*+"(?:{self.end})\r?\z')

    def opens_quote(self) -> Column:
        is_at_field_start = F.col("line").rlike(r'\A[^"]*,"')
        return (
            _has_unpaired_quote() & self.begins() & (is_at_field_start | ~self.ends())
        )


def read_csv_records(
    spark: SparkSession, path: str, shape: RecordPatterns, numbered: bool = False
) -> DataFrame:
    """Return each record's ``file`` and ``line`` (the raw text without the trailing LF or CRLF).

    A record with an open quote extends to the line that closes it, unless another record opens a
    quote first. Intermediate lines that look like records are merged only if the closing line is
    well-formed. Every other line, including a blank one, is a separate record. If ``numbered``,
    add a 1-based record number per file as ``line_no``, which requires shuffling all records.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("mark"),
        F.col("value").alias("line"),
    )
    if numbered:
        lines = materialize(lines)
    is_fragment = ~shape.begins() | _has_unpaired_quote()
    fragments = _locate_line_fragments(lines, is_fragment)
    runs, num_runs_with_gaps = materialize_and_sum(
        _find_multiline_runs(fragments, shape), F.col("has_gaps").cast("int")
    )
    if num_runs_with_gaps:
        # Some quoted text looks like complete records, so shuffle every line of the affected files.
        files_with_gaps = Lookup(
            runs.filter("has_gaps").groupBy("file").count(), "file", weight="count"
        )
        lines = files_with_gaps.join(lines, how="left")
        is_fragment |= F.col("count").isNotNull()
        fragments = _locate_line_fragments(lines, is_fragment)
        runs = _find_multiline_runs(fragments, shape)

    records = (
        lines.filter(~is_fragment)
        .select(_LINE_COLUMNS)
        .union(_merge_multiline_records(fragments, runs))
    )
    records = records.withColumn("line", _strip_carriage_return())
    return _add_record_numbers(records) if numbered else records.select("file", "line")


def _has_unpaired_quote() -> Column:
    line = F.col("line")
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _strip_carriage_return() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _sum_over_preceding_splits(count: str) -> Column:
    return F.sum(count).over(Window.partitionBy("file").orderBy("split")) - F.col(count)


def _locate_line_fragments(lines: DataFrame, is_fragment: Column) -> DataFrame:
    """Return fragments with their index in the file (``place``), sizing splits in the same pass."""
    grouped_lines = materialize(
        lines.groupBy(
            *_SPLIT_KEY, F.when(is_fragment, F.struct("mark", "line")).alias("loose")
        ).agg(F.count("*").alias("lines"), F.min("mark").alias("first_mark"))
    )
    split_stats = grouped_lines.groupBy(_SPLIT_KEY).agg(
        F.sum("lines").alias("lines"), F.min("first_mark").alias("first_mark")
    )
    return (
        grouped_lines.filter(F.col("loose").isNotNull())
        .select(*_SPLIT_KEY, "loose.*")
        .join(
            split_stats.withColumn("before", _sum_over_preceding_splits("lines")),
            _SPLIT_KEY,
        )
        .select(
            *_LINE_COLUMNS,
            (F.col("before") + F.col("mark") - F.col("first_mark")).alias("place"),
        )
    )


def _find_multiline_runs(fragments: DataFrame, shape: RecordPatterns) -> DataFrame:
    """Find each ``run`` of fragments from the line opening a quote (``head``) to its closing line.

    ``has_gaps`` is true if the run spans non-fragment lines. Fragments are partitioned into blocks
    by line index, and each block overlaps the start of the next, so a file with many fragments is
    still distributed across many tasks.
    """
    line_index = F.col("place")
    start_index = F.col("head")
    block_ids = (
        floor_div(index, _LINES_PER_BLOCK)
        for index in (line_index, line_index - MAX_RECORD_LINES)
    )
    block_window = Window.partitionBy("file", "block").orderBy(line_index)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    # A closing quote resets the state to -1, meaning no quote is open.
    opened_at = F.when(shape.opens_quote(), line_index).when(_has_unpaired_quote(), -1)
    last_opened_at = F.last(opened_at, ignorenulls=True).over(preceding_window)
    return (
        fragments.withColumn("block", F.explode(F.array_distinct(F.array(*block_ids))))
        .withColumn(
            "head", F.when(shape.opens_quote(), line_index).otherwise(last_opened_at)
        )
        .filter((start_index >= 0) & (line_index - start_index < MAX_RECORD_LINES))
        .filter(floor_div(start_index, _LINES_PER_BLOCK) == F.col("block"))
        .groupBy("file", "head")
        .agg(
            F.sort_array(F.collect_list(F.struct(line_index, "line"))).alias("run"),
            (F.max(line_index) - start_index >= F.count("*")).alias("has_gaps"),
            F.some(shape.begins() & (line_index > start_index)).alias("holds_records"),
            F.some(_has_unpaired_quote() & (line_index > start_index)).alias(
                "is_closed"
            ),
            F.max_by(shape.ends(), line_index).alias("ends_soundly"),
        )
        .filter("is_closed AND (ends_soundly OR NOT (has_gaps OR holds_records))")
        .select("file", "head", "run", "has_gaps")
    )


def _merge_multiline_records(fragments: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge each run into its first line, leaving fragments outside any run unchanged."""
    merged_text = F.when(
        F.col("place") == F.col("head"), F.array_join("run.line", "\n")
    ).alias("whole")
    run_lines = runs.withColumn("place", F.explode("run.place"))
    return (
        fragments.join(
            run_lines.select("file", "place", "head", merged_text),
            ["file", "place"],
            "left",
        )
        .filter(F.col("head").isNull() | F.col("whole").isNotNull())
        .withColumn("line", F.coalesce("whole", "line"))
        .select(_LINE_COLUMNS)
    )


def _add_record_numbers(records: DataFrame) -> DataFrame:
    split_counts = records.groupBy(_SPLIT_KEY).count()
    split_row_number = F.row_number().over(
        Window.partitionBy(_SPLIT_KEY).orderBy("mark")
    )
    return (
        records.withColumn("in_split", split_row_number)
        .join(
            split_counts.withColumn("before", _sum_over_preceding_splits("count")),
            _SPLIT_KEY,
        )
        .select("file", (F.col("before") + F.col("in_split")).alias("line_no"), "line")
    )
