"""Custom exceptions raised by jobs."""


class PlayCountsError(Exception):
    """Base class for all exceptions in this package."""


class SourceUnavailableError(PlayCountsError):
    """The topic could not be reached before the timeout."""


class CheckpointMismatchError(PlayCountsError):
    """A stream's checkpoint does not match its stored output."""


class ReconciliationError(PlayCountsError):
    """Output totals do not match the source data."""


class ConcurrentWriteError(PlayCountsError):
    """A concurrent writer committed to the same location first."""
