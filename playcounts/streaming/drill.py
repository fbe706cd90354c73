"""A restart drill, to see a streaming job recover before it has to."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from playcounts.sources.topics import Batching
from playcounts.streaming.base import StreamJob


class _StagedCrash(Exception):
    """The failure that the drill causes."""


def inject_failure_after_write(
    job: StreamJob, batching: Batching, batch_id: int
) -> bool:
    """Run the job, and make it fail when that batch is stored but its progress is not recorded.

    That is the worst moment, as the next start delivers the batch again. Returns whether the topic
    reached as far as that batch.
    """

    def crash(_: DataFrame, stored: int) -> None:
        if stored == batch_id:
            raise _StagedCrash

    def is_real(entry: logging.LogRecord) -> bool:
        return not (entry.exc_info and isinstance(entry.exc_info[1], _StagedCrash))

    callback_log = logging.getLogger("py4j.clientserver")
    callback_log.addFilter(is_real)
    earlier, job.after_batch = job.after_batch, crash
    try:
        job.drain(batching)
    except _StagedCrash:
        return True
    except StreamingQueryException as failure:
        if _StagedCrash.__name__ not in str(failure):
            raise
        return True
    finally:
        job.after_batch = earlier
        callback_log.removeFilter(is_real)
    return False
