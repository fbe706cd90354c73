import os
import signal

import pytest

from playcounts.cli import build_parser, main
from playcounts.jobs.results import read_export
from playcounts.operators.counting import sum_of_counts
from playcounts.streaming.counting import CountingStream
from tests.support import record, create_records_df, collect_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns stdout without spaces."""

    def run_command(command):
        assert main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_defaults():
    produce, stream, demo = (
        build_parser().parse_args([command])
        for command in ("produce", "stream", "demo")
    )
    assert (produce.bootstrap_servers, produce.topic) == (
        "localhost:9092",
        "music-plays",
    )
    assert (produce.rate, produce.total) == (1, 100)
    assert (stream.output_path, stream.checkpoint_location) == (
        "./output",
        "./checkpoint",
    )
    assert (demo.duration, demo.rate, demo.max_wait) == (60, 1, 60)


def test_produce_stream_analyze_export_and_import_end_to_end(spark, run, tmp_path):
    records = create_records_df(
        spark, [record(genre=genre) for genre in ("pop", "rock", "pop")]
    )
    records.write.parquet(str(tmp_path / "records"))
    run("produce --topic-folder @ --topic plays --records @/records --unlimited")
    path_args = "--output-path @/out --checkpoint-location @/progress"
    run(f"stream --topic-folder @ --input-topic plays {path_args} --once")
    stdout = run("analyze @/out/results")
    assert "|1|pop|2|\n|2|rock|1|" in stdout and "Damagedrecords:0" in stdout
    run("export-csv @/out/results --output-path @/export --single-file")
    assert "|ok|2|" in run("import-csv @/export --output-path @/imported")


def test_stream_output_feeds_maintenance_commands_and_live_view(spark, run, tmp_path):
    create_records_df(spark, [record()] * 4).coalesce(1).write.parquet(
        str(tmp_path / "records")
    )
    topic_args = "--topic-folder @ --segment-size 2"
    run(f"produce {topic_args} --records @/records --unlimited")
    run(
        f"stream {topic_args} --output-path @/out --checkpoint-location @/at --batch-size 2 --once"
    )
    run("compact @/out/results --output-path @/table")
    assert "|pop|4|2|" in run("show @/table")
    run("compact @/out/results --output-path @/table --hourly-before 2026-01-01")
    assert "|hour|" in run("show @/table")
    assert len(run("show @/table --unused").splitlines()) == 1
    run("repair @/out/results --output-path @/repaired")
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/repaired"), "count", "copies")
        == [(2, 1)] * 2
    )
    path_args = "--output-path @/ranking --checkpoint-location @/ranked"
    run(f"live genre-ranking {topic_args} {path_args} --ledger @/out/results --once")
    assert "|pop|8|4|1|" in run("show @/ranking")


def test_generated_plays_are_ranked_and_backfilled(spark, run, tmp_path):
    run("produce --topic-folder @ --rate 1000 --total 25")
    stdout = run(
        "rank --topic-folder @ --output-path @/out --checkpoint-location @/at --top 1"
    )
    assert "\n|1|" in stdout and "\n|2|" not in stdout
    run("backfill --topic-folder @ --output-path @/rebuilt --format csv")
    assert sum_of_counts(read_export(spark, f"{tmp_path}/rebuilt/counts")) == 25


def test_demo_counts_all_published_messages(spark, run, tmp_path):
    run(
        "demo --topic-folder @ --duration 2 --output-path @/out --checkpoint-location @/progress"
    )
    published_count = spark.read.parquet(f"{tmp_path}/music-plays/*").count()
    assert (
        sum_of_counts(read_export(spark, f"{tmp_path}/out/results"))
        == published_count
        > 0
    )


def test_sigterm_stops_stream_after_current_batch_commits(run, tmp_path, monkeypatch):
    original_store = CountingStream.store

    def send_sigterm_then_store(*args):
        os.kill(os.getpid(), signal.SIGTERM)
        original_store(*args)

    monkeypatch.setattr(CountingStream, "store", send_sigterm_then_store)
    run("produce --topic-folder @ --total 1")
    run("stream --topic-folder @ --output-path @/out --checkpoint-location @/progress")
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_stream_logs_when_no_messages_are_received(run, caplog):
    run(
        "stream --topic-folder @ --output-path @/out --checkpoint-location @/progress --once"
    )
    assert "No messages came from topic music-plays" in caplog.text


def test_run_command_writes_named_report(spark, run, samples, tmp_path):
    run(
        f"run play_field_profile --data-dir {samples / 'sf0.001'} --output-path @/profile"
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 4


def test_analyze_exits_with_error_when_results_are_missing(spark, tmp_path, caplog):
    assert main(["analyze", str(tmp_path / "nowhere")]) == 1
    assert "there are no results" in caplog.text
