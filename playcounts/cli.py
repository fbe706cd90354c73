"""The command line. Master, memory and connectors are set through ``spark-submit``."""

import logging
import signal
import threading
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playcounts.errors import PlayCountsError
from playcounts.jobs import intake, ledger, publish, results
from playcounts.operators.counting import CHART_SIZE
from playcounts.plans.catalog import discover_plans
from playcounts.schemas import DEFAULT_TOPIC, LEDGER_SCHEMA, RECORD_SCHEMA
from playcounts.session import session_builder
from playcounts.sources.topics import (
    DEFAULT_BOOTSTRAP_SERVERS,
    MESSAGES_PER_SEGMENT,
    Batching,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from playcounts.storage.files import FORMATS, file_reader, file_writer
from playcounts.storage.tables import Table
from playcounts.streaming import (
    counting,
    final_counts,
    live_charts,
    live_counts,
    live_sessions,
)
from playcounts.streaming.base import StreamJob
from playcounts.streaming.batch_log import BatchLogStream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

LIVE_VIEWS = {
    "batch-log": BatchLogStream,
    "final-minutes": final_counts.FinalCountStream,
    "current-minutes": live_counts.MinuteUpsertStream,
    "sliding-counts": live_counts.SlidingCountStream,
    "deduplicated-plays": live_counts.DedupeStream,
    "sessions": live_sessions.SessionStream,
    "track-charts": live_charts.HourlyTrackChartStream,
    "genre-ranking": live_charts.GenreRankingStream,
    "surge-alerts": live_charts.SurgeAlertStream,
}


def produce(spark: SparkSession, options: Namespace) -> None:
    """Publish generated or stored play records to the topic."""
    topic = _topic(spark, options)
    limits = publish.Limits(options.rate, options.total, options.duration)
    if options.unlimited:
        limits = publish.UNLIMITED
    with _stop_on_signal() as stop:
        if options.records:
            records = spark.read.schema(RECORD_SCHEMA).parquet(options.records)
            publish.publish_records(records, topic, limits, stop)
        else:
            publish.publish_generated(topic, limits, options.seed, stop)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Count the topic's plays per minute and genre, and append each batch to the results."""
    _run_stream(_build_counting_stream(spark, options), options)


def live(spark: SparkSession, options: Namespace) -> None:
    """Keep one of the live views of the topic current."""
    inputs = {}
    if options.view == "genre-ranking":
        inputs["ledger"] = _read_ledger(spark, options)
    if options.view == "surge-alerts":
        if not options.archive:
            raise ValueError("surge alerts need --archive to tell what is usual")
        inputs["archive"] = spark.read.schema(RECORD_SCHEMA).parquet(options.archive)
    places = (options.output_path, options.checkpoint_location)
    _run_stream(
        LIVE_VIEWS[options.view](_topic(spark, options), *places, **inputs), options
    )


def demo(spark: SparkSession, options: Namespace) -> None:
    """Publish generated plays and count them, in one run that ends by itself."""
    job = _build_counting_stream(spark, options)
    limits = publish.Limits(options.rate, duration=options.duration)

    def send(stop: threading.Event) -> None:
        publish.publish_generated(job.topic, limits, stop=stop)

    with _stop_on_signal() as stop:
        counting.publish_and_count(
            send, job, options.duration, _batching(options), stop
        )


def analyze(spark: SparkSession, options: Namespace) -> None:
    """Show the most played genres in CSV results."""
    analysis = results.analyze_results(spark, options.results_path, options.top)
    analysis.ranking.show(options.top, truncate=False)
    print(f"Damaged records: {analysis.damaged_records}")


def rank(spark: SparkSession, options: Namespace) -> None:
    """Bring a Parquet ledger up to date with the topic, and show the most played genres in it."""
    places = (options.output_path, options.checkpoint_location)
    topic = _topic(spark, options)
    ranking = counting.count_and_rank(topic, *places, _batching(options), options.top)
    ranking.show(options.top, truncate=False)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the counts from the whole topic in one batch run, divided by day."""
    intake.backfill_counts(
        _topic(spark, options).read(), options.output_path, options.format
    )


def export_csv(spark: SparkSession, options: Namespace) -> None:
    """Merge a stream's CSV results into one row per minute and genre, in a new folder."""
    counts = results.read_export(spark, options.results_path)
    results.export_counts(counts, options.output_path, options.single_file)


def import_csv(spark: SparkSession, options: Namespace) -> None:
    """Load old CSV results into a typed table, keeping damaged records aside."""
    outcome = results.import_result_files(
        spark, options.results_path, options.output_path
    )
    outcome.groupBy("status").count().show()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge a ledger of partial counts into a table with one row per window and genre."""
    counts = _read_ledger(spark, options)
    if options.hourly_before:
        ledger.downsample(counts, options.hourly_before, options.output_path)
    else:
        ledger.compact_ledger(counts, options.output_path)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Write a ledger to a new folder without the rows that replayed batches wrote twice."""
    ledger.drop_replayed_rows(_read_ledger(spark, options), options.output_path)


def show(spark: SparkSession, options: Namespace) -> None:
    """Show the current rows of a table that a job keeps, or store them as plain Parquet."""
    table = Table(spark, options.table_path)
    if options.unused:
        print(*table.unused_folders(), sep="\n")
    else:
        _show_or_write(table.read(), options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a named job or report on a folder of data sets, and show or store its result."""
    _show_or_write(discover_plans()[options.name](spark, options.data_dir), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playcounts", description="Count and analyse music plays."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        options.set_defaults(command=command)
        return options

    options = _add_topic_args(add(produce))
    options.add_argument("--rate", type=float, default=1, help="messages per second")
    options.add_argument("--total", type=int, default=100, help="messages to send")
    options.add_argument(
        "--duration", type=float, help="seconds to send for; overrides --total"
    )
    options.add_argument(
        "--unlimited", action="store_true", help="lift all three limits"
    )
    options.add_argument(
        "--records", help="Parquet table of records to send; else generated ones"
    )
    options.add_argument(
        "--seed", type=int, help="makes generated ids and genres repeatable"
    )

    options = _add_termination_args(
        _add_stream_args(add(stream), "./output", "./checkpoint")
    )
    options.add_argument(
        "--format", choices=FORMATS, default="csv", help="format of the results"
    )
    options.add_argument(
        "--strict", action="store_true", help="refuse times that are a bare date"
    )

    options = _add_termination_args(_add_stream_args(add(live)))
    options.add_argument("view", choices=LIVE_VIEWS, metavar="VIEW", help="%(choices)s")
    options.add_argument("--archive", help="Parquet table of records, for surge-alerts")
    _add_ledger_args(options, "--ledger", "counts for genre-ranking to start from")

    options = _add_stream_args(add(demo), "./demo_output", "./demo_checkpoint")
    options.add_argument("--rate", type=float, default=1, help="messages per second")
    options.add_argument(
        "--duration",
        type=float,
        default=counting.TIMED_RUN_SECONDS,
        help="seconds to run for",
    )
    options.set_defaults(format="csv", strict=False)

    options = _add_results_args(add(analyze))
    options.add_argument("--top", type=int, default=CHART_SIZE, help="genres to show")

    options = _add_stream_args(add(rank), "./ledger", "./ledger_checkpoint")
    options.add_argument("--top", type=int, default=CHART_SIZE, help="genres to show")

    options = _add_topic_args(add(backfill))
    options.add_argument(
        "--output-path", required=True, help="folder for counts and quarantine"
    )
    options.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of counts"
    )

    options = _add_results_args(add(export_csv))
    options.add_argument("--output-path", required=True, help="folder to create")
    options.add_argument(
        "--single-file", action="store_true", help="one file, in time order"
    )

    options = _add_results_args(add(import_csv))
    options.add_argument("--output-path", required=True, help="folder to create")

    options = _add_ledger_args(add(compact), "ledger", "folder of partial counts")
    options.add_argument("--output-path", required=True, help="table to replace")
    options.add_argument(
        "--hourly-before",
        type=datetime.fromisoformat,
        help="keep only hours before this UTC time",
    )

    options = _add_ledger_args(add(repair), "ledger", "folder of partial counts")
    options.add_argument("--output-path", required=True, help="folder to create")

    options = add(show)
    options.add_argument("table_path", help="folder of the table")
    options.add_argument(
        "--unused", action="store_true", help="list its replaced folders instead"
    )
    options.add_argument("--output-path", help="new folder for the rows, as Parquet")

    options = add(run)
    options.add_argument(
        "name", choices=sorted(discover_plans()), metavar="NAME", help="%(choices)s"
    )
    options.add_argument(
        "--data-dir", required=True, help="folder that holds the data sets"
    )
    options.add_argument("--output-path", help="new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playcounts").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        options.command(spark, options)
    except (PlayCountsError, AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _add_topic_args(options: ArgumentParser) -> ArgumentParser:
    place = options.add_mutually_exclusive_group()
    place.add_argument(
        "--bootstrap-servers", default=DEFAULT_BOOTSTRAP_SERVERS, help="of Kafka"
    )
    place.add_argument(
        "--topic-folder", help="existing folder that stands in for the broker"
    )
    options.add_argument(
        "--topic", "--input-topic", default=DEFAULT_TOPIC, help="topic name"
    )
    options.add_argument(
        "--segment-size",
        type=int,
        default=MESSAGES_PER_SEGMENT,
        help="most messages in one file of a topic folder",
    )
    return options


def _add_stream_args(
    options: ArgumentParser, output: str | None = None, checkpoint: str | None = None
) -> ArgumentParser:
    _add_topic_args(options)
    options.add_argument(
        "--output-path", default=output, required=not output, help="for results"
    )
    options.add_argument(
        "--checkpoint-location",
        default=checkpoint,
        required=not checkpoint,
        help="for progress",
    )
    options.add_argument("--batch-size", type=int, help="messages that make a batch")
    options.add_argument(
        "--max-wait",
        type=float,
        default=Batching.max_wait,
        help="seconds until a batch is cut",
    )
    return options


def _add_termination_args(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--duration", type=float, help="seconds to run for; else until stopped"
    )
    options.add_argument(
        "--once", action="store_true", help="take what is there now, and end"
    )
    return options


def _add_ledger_args(
    options: ArgumentParser, name: str, purpose: str
) -> ArgumentParser:
    options.add_argument(name, help=purpose)
    options.add_argument(
        "--ledger-format", choices=FORMATS, default="csv", help="of those counts"
    )
    return options


def _add_results_args(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "results_path",
        nargs="?",
        default="./demo_output/results",
        help="CSV file or folder",
    )
    return options


def _topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.topic_folder:
        topic = FolderTopic(
            spark, options.topic_folder, options.topic, options.segment_size
        )
    else:
        topic = KafkaTopic(spark, options.bootstrap_servers, options.topic)
    topic.wait_until_available()
    return topic


def _batching(options: Namespace) -> Batching:
    return Batching(options.batch_size, options.max_wait)


def _build_counting_stream(
    spark: SparkSession, options: Namespace
) -> counting.CountingStream:
    places = (options.output_path, options.checkpoint_location)
    return counting.CountingStream(
        _topic(spark, options), *places, options.format, options.strict
    )


def _run_stream(job: StreamJob, options: Namespace) -> None:
    """A run that ends by itself takes in what is pending; one that is told to stop leaves it."""
    with _stop_on_signal() as stop:
        if not options.once:
            job.follow(_batching(options), options.duration, stop)
        if not stop.is_set():
            job.drain(_batching(options), stop)
    job.warn_if_idle()


def _read_ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    reader = file_reader(spark, options.ledger_format, LEDGER_SCHEMA)
    return reader.load([options.ledger] if options.ledger else [])


def _show_or_write(rows: DataFrame, options: Namespace) -> None:
    if options.output_path:
        file_writer(rows, "parquet").save(options.output_path)
    else:
        rows.show(truncate=60)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """An event that Ctrl-C or a request to terminate sets, so that work can end cleanly."""
    stop = threading.Event()
    # A handler that set the event itself could interrupt a wait that holds the event's lock.
    earlier = {
        number: signal.signal(
            number, lambda *_: threading.Thread(target=stop.set).start()
        )
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)
