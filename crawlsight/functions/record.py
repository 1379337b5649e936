"""Predicates and derived columns over the standard log record schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsight.functions.messages import KEY_MARKER, access_key_in, repo_in

# The API stage name, warning level and failure keyword used in the crawler's logs.
API_STAGE = "api_client.rb"
WARN_LEVEL = "WARN"
FAILURE_KEYWORD = "Failed"


def in_stage(stage: str = API_STAGE) -> Column:
    """Match records logged by the given retrieval stage."""
    return F.col("retrieval_stage") == stage


def has_level(level: str = WARN_LEVEL) -> Column:
    """Match records with exactly this log level."""
    return F.col("debug_level") == level


def from_client(client_id: int) -> Column:
    """Match records logged by the given crawler client."""
    return F.col("download_id") == client_id


def message_starts_with(prefix: str) -> Column:
    """Match records whose message starts with the prefix (case-sensitive)."""
    return F.col("rest").startswith(prefix)


def message_contains(substring: str) -> Column:
    """Match records whose message contains the substring (case-sensitive)."""
    return F.col("rest").contains(substring)


def is_api_failure(stage: str = API_STAGE) -> Column:
    """Match failures attributed to a client: those logged by its API stage."""
    return in_stage(stage) & message_starts_with(FAILURE_KEYWORD)


def is_key_failure(marker: str = KEY_MARKER) -> Column:
    """Match failures attributed to an access key: those from any stage that reference a key."""
    return message_starts_with(FAILURE_KEYWORD) & message_contains(marker)


def mentions_failure() -> Column:
    """Match failures attributed to a repository: any mention of the keyword, including retries."""
    return message_contains(FAILURE_KEYWORD)


def level_flag(level: str = WARN_LEVEL) -> Column:
    """Return 1 if the record has exactly this log level, else 0."""
    return has_level(level).cast("int")


def hour() -> Column:
    """Return the ``hour`` column: 0 to 23 in the client's local time."""
    return F.hour("logged_at").alias("hour")


def log_date() -> Column:
    """Return the ``log_date`` column: the date in the client's local time."""
    return F.col("logged_at").cast("date").alias("log_date")


def repo() -> Column:
    """Return the ``repo`` column: ``owner/name`` from the message's URL, or ``''``."""
    return repo_in(F.col("rest")).alias("repo")


def access_key(marker: str = KEY_MARKER) -> Column:
    """Return the ``access_key`` column: the key referenced in the message, or null."""
    return access_key_in(F.col("rest"), marker).alias("access_key")
