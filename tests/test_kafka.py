"""Test ``KafkaTopic`` end to end with a fake Spark connector that needs no broker."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource

from playcounts.jobs.publish import publish_records
from playcounts.sources.topics import KafkaTopic
from playcounts.streaming.counting import count_and_rank
from tests.support import record, create_records_df, collect_rows


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Register a fake Kafka connector that stores each topic as a file, one message per line.

    The classes are defined locally so they are pickled by value for the Python workers.
    """

    def get_log_path(options, topic_option):
        return (
            tmp_path
            / f"{options[topic_option]} at {options['kafka.bootstrap.servers']}"
        )

    class Producer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.log = get_log_path(options, "topic")

        def write(self, rows):
            with self.log.open("ab") as log_file:
                log_file.writelines(value + b"\n" for (value,) in rows)
            return datasource.WriterCommitMessage()

    class Consumer(datasource.DataSourceReader):
        def __init__(self, options):
            self.topic = options["subscribe"]
            self.log = get_log_path(options, "subscribe")

        def read(self, partition):
            for offset, value in enumerate(self.log.read_bytes().splitlines()):
                yield None, value, self.topic, 0, offset, datetime.now(UTC), 0

    class StreamConsumer(datasource.SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.messages = list(Consumer(options).read(None))

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.messages[start["next"] :]), {"next": len(self.messages)}

        def readBetweenOffsets(self, start, end):
            return iter(self.messages[start["next"] : end["next"]])

    class Connector(datasource.DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return (
                "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT"
            )

        def writer(self, schema, overwrite):
            return Producer(self.options)

        def reader(self, schema):
            return Consumer(self.options)

        def simpleStreamReader(self, schema):
            return StreamConsumer(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr(KafkaTopic, "connector", Connector.name())
    return "broker:9092"


def test_plays_published_to_kafka_are_counted_and_ranked(spark, broker, tmp_path):
    topic = KafkaTopic(spark, broker, "plays")
    records_df = create_records_df(
        spark, [record(genre=genre) for genre in ("pop", None, "pop")]
    )
    publish_records(records_df.coalesce(1), topic)
    assert collect_rows(topic.read(), "topic", "msg_offset") == [
        ("plays", offset) for offset in range(3)
    ]
    ranking_df = count_and_rank(topic, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    assert collect_rows(ranking_df) == [(1, "pop", 2), (2, None, 1)]
