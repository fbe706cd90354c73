"""Tests for CSV result files. The malformed records are synthetic."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playcounts.jobs import results
from playcounts.session import temporary_settings
from playcounts.sources import csv_records
from playcounts.sources.datasets import read_result_lines
from playcounts.sources.results import (
    HEADER_LINE,
    parse_result_lines,
    read_result_files,
)
from tests.awkward import MALFORMED_LINES, LABELS, csv_line
from tests.support import (
    at,
    collect_multiset,
    create_counts_df,
    create_df,
    collect_rows,
)


def write_results(path, lines, line_ending="\r\n"):
    path.write_bytes(
        "".join(line + line_ending for line in [HEADER_LINE, *lines]).encode()
    )
    return str(path)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_round_trips(spark, tmp_path, single_file):
    counts_df = create_counts_df(
        spark, [(at(), genre, 2**40) for genre in [*LABELS, "a\x00b"]]
    )
    results.export_counts(counts_df, str(tmp_path / "export"), single_file)
    assert collect_multiset(
        results.read_export(spark, str(tmp_path / "export"))
    ) == collect_multiset(counts_df)


def test_single_file_export_is_standard_csv_sorted_by_time(spark, tmp_path):
    rows = [
        (at(1), 'a "b", c', 3),
        (at(), "rock", 8),
        (at(), "pop", 10),
        (at(), "pop", 5),
    ]
    results.export_counts(
        create_counts_df(spark, rows), str(tmp_path / "export"), single_file=True
    )
    (file,) = (tmp_path / "export").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["window_start", "window_end", "genre", "count"],
        ["2025-11-03 12:00:00", "2025-11-03 12:01:00", "pop", "15"],
        ["2025-11-03 12:00:00", "2025-11-03 12:01:00", "rock", "8"],
        ["2025-11-03 12:01:00", "2025-11-03 12:02:00", 'a "b", c', "3"],
    ]


def test_lines_are_validated_independently(spark):
    lines = [*MALFORMED_LINES, csv_line("a,b", 1)[:-3], HEADER_LINE, csv_line("pop", 1)]
    parsed_df = parse_result_lines(
        create_df(spark, [(line,) for line in lines], "line STRING")
    )
    expected = [
        *[("damaged", None)] * (len(MALFORMED_LINES) + 1),
        ("header", None),
        ("ok", 1),
    ]
    assert collect_rows(parsed_df, "status", "count") == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_genres_in_externally_written_files(spark, tmp_path, ending):
    lines = [*(csv_line(genre, 1) for genre in LABELS), *MALFORMED_LINES, HEADER_LINE]
    records_df = read_result_files(
        spark, write_results(tmp_path / "results.csv", lines, ending)
    )
    expected = Counter(("ok", genre or None) for genre in LABELS)
    expected.update({("damaged", None): len(MALFORMED_LINES), ("header", None): 2})
    assert collect_multiset(records_df, "status", "genre") == expected


def test_analysis_aggregates_all_files_and_counts_malformed_records(spark, tmp_path):
    (tmp_path / "older").mkdir()
    write_results(
        tmp_path / "a.csv", [csv_line("pop", 15), csv_line("080", 8), "cut off"]
    )
    write_results(
        tmp_path / "older" / "b.csv", [csv_line("pop", 15), csv_line("80", 3)]
    )
    write_results(tmp_path / "only_header.csv", [])
    analysis = results.analyze_results(spark, str(tmp_path))
    assert collect_rows(analysis.ranking) == [
        (1, "pop", 30),
        (2, "080", 8),
        (3, "80", 3),
    ]
    assert analysis.damaged_records == 1


def test_header_only_file_produces_empty_ranking(spark, tmp_path):
    analysis = results.analyze_results(
        spark, write_results(tmp_path / "results.csv", [])
    )
    assert (collect_rows(analysis.ranking), analysis.damaged_records) == ([], 0)


def test_import_retains_malformed_records_with_file_and_line_number(spark, tmp_path):
    path = write_results(
        tmp_path / "old.csv", [csv_line("a\nb", 4), "cut off", csv_line("pop", 5)]
    )
    results.import_result_files(spark, path, str(tmp_path / "out"))
    counts_df = spark.read.parquet(str(tmp_path / "out" / "status=ok"))
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "status=damaged"))
    assert sorted(collect_rows(counts_df, "line_no", "genre", "count")) == [
        (2, "a\nb", 4),
        (4, "pop", 5),
    ]
    assert collect_rows(malformed_df, "file", "line_no", "line") == [
        (f"file:{path}", 3, "cut off")
    ]


def test_counts_all_records_after_unclosed_quote(spark, tmp_path):
    truncated_line = csv_line("a,b", 1)[:-3]
    lines = [
        truncated_line,
        *[csv_line("pop", 1)] * 1_000,
        truncated_line,
        "",
        csv_line("two\nlines", 2),
    ]
    analysis = results.analyze_results(
        spark, write_results(tmp_path / "results.csv", lines)
    )
    assert collect_rows(analysis.ranking) == [(1, "pop", 1_000), (2, "two\nlines", 2)]
    assert analysis.damaged_records == 3


def test_multiline_records_stay_intact_across_input_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 6)
    monkeypatch.setattr(csv_records, "_LINES_PER_BLOCK", 7)
    genres = ["pop", "a\nb", 'a\n"b"\r\n\nc', "\n"]
    malformed_lines = ["", csv_line("a,b", "x"), csv_line("a\nb", "x")]
    lines = [*(csv_line(genre, 1) for genre in genres), *malformed_lines]
    path = write_results(tmp_path / "results.csv", lines * 20)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        assert (
            len(
                collect_multiset(read_result_files(spark, path), F.spark_partition_id())
            )
            > 20
        )
        records = collect_rows(
            read_result_files(spark, path, numbered=True), "line_no", "line"
        )
    assert sorted(records) == list(enumerate([HEADER_LINE, *lines * 20], 1))


def test_stored_records_round_trip_with_line_numbers_and_text(spark, samples, tmp_path):
    stored_df = parse_result_lines(read_result_lines(spark, str(samples / "sf0.01")))
    expected = sorted(collect_rows(stored_df, "file_id", "line_no", "line", "status"))
    for file_id in {row[0] for row in expected}:
        text = "".join(f"{row[2]}\r\n" for row in expected if row[0] == file_id)
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    records_df = read_result_files(spark, str(tmp_path), numbered=True)
    actual = collect_rows(records_df, "file", "line_no", "line", "status")
    assert sorted((int(Path(file).stem), *rest) for file, *rest in actual) == expected


def test_genre_with_embedded_csv_records_parses_as_single_field(spark, tmp_path):
    embedded_line = csv_line("pop", 999)
    genres = [
        f"a\n{embedded_line}\nb",
        f"a\n{embedded_line}",
        f"\n{HEADER_LINE}\r\n{embedded_line}\n{embedded_line}\n",
    ]
    truncated_line = csv_line("a,b", 1)[:-3]
    stray_quote = 'a stray " quote'
    lines = [
        *(csv_line(genre, 1) for genre in genres),
        truncated_line,
        csv_line("pop", 1),
        stray_quote,
    ]
    write_results(tmp_path / "imitating.csv", lines)
    write_results(tmp_path / "ordinary.csv", [csv_line("a\nb", 2), *lines[-3:]])
    analysis = results.analyze_results(spark, str(tmp_path))
    totals = dict(collect_rows(analysis.ranking, "genre", "total_plays"))
    assert totals == {"pop": 2, "a\nb": 2} | dict.fromkeys(genres, 1)
    assert analysis.damaged_records == 4
