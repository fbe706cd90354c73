"""Parse CSV results from any current or legacy writer, tolerating malformed records.

Every record gets a ``status``: ``ok``, ``header`` or ``damaged``. The four count
columns are populated for ``ok`` records only. Legacy writers serialized null and empty genres
identically, so both are read as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcounts.functions.times import WINDOW_FORMAT, matches, parse_as_utc
from playcounts.operators.decoding import with_parsed
from playcounts.schemas import COUNT_FIELDS
from playcounts.sources.csv_records import RecordPatterns, read_csv_records
from playcounts.storage.files import Location

OK, HEADER, DAMAGED = "ok", "header", "damaged"

HEADER_LINE = ",".join(COUNT_FIELDS)

_TIME_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_COUNT_PATTERN = r"\d{1,12}"
_GENRE_PATTERN = r'(?:[^",][^,]*|"(?:[^"]++|"")*+"|)'
_RECORD_PATTERN = f'(?:{_TIME_PATTERN}|"{_TIME_PATTERN}"),(?:{_TIME_PATTERN}|"{_TIME_PATTERN}"),{_GENRE_PATTERN},(?:{_COUNT_PATTERN}|"{_COUNT_PATTERN}")'
_BOUNDARY_PATTERNS = RecordPatterns(
    start=f'"?{_TIME_PATTERN}"?,|{HEADER_LINE}',
    end=f',(?:{_COUNT_PATTERN}|"{_COUNT_PATTERN}")',
)


def _with_status(
    records: DataFrame, is_well_formed: Column, raw_fields: Sequence[Column]
) -> DataFrame:
    """Add ``status`` and the four typed count columns parsed from the raw fields of ``line``."""
    start, end, genre, count = raw_fields
    typed_fields = F.struct(
        parse_as_utc(start).alias("window_start"),
        parse_as_utc(end).alias("window_end"),
        genre.alias("genre"),
        count.try_cast("bigint").alias("count"),
    )
    is_ok = (
        F.col("typed.window_start").isNotNull() & F.col("typed.window_end").isNotNull()
    )
    is_header = F.col("line") == HEADER_LINE
    columns = {"status": F.when(is_ok, OK).when(is_header, HEADER).otherwise(DAMAGED)}
    columns |= {name: F.when(is_ok, F.col("typed")[name]) for name in COUNT_FIELDS}
    columns["genre"] = F.nullif(columns["genre"], F.lit(""))
    parsed = with_parsed(records, "typed", F.when(is_well_formed, typed_fields))
    return parsed.withColumns(columns).drop("typed")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse the complete CSV record in each row's ``line``, adding status and count columns.

    Only the genre can contain a comma, so it is the text between the second and last commas.
    Each line is parsed independently, so a malformed line cannot affect the others.
    """
    line, time_fields, count_field, genre_field = map(
        F.col, ("line", "times", "last", "field")
    )
    quote = F.lit('"')
    genre_length = F.length(line) - F.length(time_fields) - F.length(count_field) - 2
    tokenized = lines.withColumns(
        {
            "times": F.substring_index(line, ",", 2),
            "last": F.substring_index(line, ",", -1),
        }
    ).withColumn("field", line.substr(F.length(time_fields) + 2, genre_length))
    unquoted_times = F.replace(time_fields, quote)
    unquoted_genre = F.replace(
        genre_field.substr(F.lit(2), F.length(genre_field) - 2), F.lit('""'), quote
    )
    raw_fields = (
        F.left(unquoted_times, F.lit(len(WINDOW_FORMAT))),
        F.substring(unquoted_times, len(WINDOW_FORMAT) + 2, len(WINDOW_FORMAT)),
        F.when(genre_field.startswith(quote), unquoted_genre).otherwise(genre_field),
        F.replace(count_field, quote),
    )
    return _with_status(tokenized, matches(line, _RECORD_PATTERN), raw_fields).drop(
        "times", "last", "field"
    )


def read_result_files(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read records from a CSV result file, or recursively from a directory of them.

    ``file`` is the record's source path and ``line`` is its raw text. If ``numbered``,
    ``line_no`` numbers each file's records from 1. Blank lines and records with an unterminated
    quote are marked ``damaged``; subsequent records are unaffected.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there are no results at {path}")
    return parse_result_lines(
        read_csv_records(spark, path, _BOUNDARY_PATTERNS, numbered)
    )
