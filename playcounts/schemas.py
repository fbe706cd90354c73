"""Schemas and constants shared by all jobs. No job infers a schema from text."""

# The genre labels that client apps are expected to send. Not enforced, so others may appear.
GENRES = (
    "pop",
    "rock",
    "jazz",
    "classical",
    "electronic",
    "hip-hop",
    "country",
    "blues",
)

DEFAULT_TOPIC = "music-plays"

# A raw play record as reported by a device: four strings, each of which may be null or invalid.
RECORD_FIELDS = ("user_id", "track_id", "genre", "timestamp")
RECORD_SCHEMA = ", ".join(f"{field} STRING" for field in RECORD_FIELDS)

# A play is a record whose timestamp parsed successfully.
PLAY_FIELDS = ("user_id", "track_id", "genre", "played_at")

# A topic message, identified by partition and offset. The value should contain one record.
MESSAGE_KEY = ("partition_id", "msg_offset")
MESSAGE_ENVELOPE = (*MESSAGE_KEY, "received_at")
MESSAGE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, received_at TIMESTAMP, value BINARY"
)

# Play counts per window and genre: the schema of the ledger and the CSV results.
COUNT_KEY = ("window_start", "window_end", "genre")
COUNT_FIELDS = (*COUNT_KEY, "count")
COUNT_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, genre STRING, count BIGINT"
)
LEDGER_SCHEMA = f"batch_id BIGINT, {COUNT_SCHEMA}"
