"""Parsing for web server access logs in the combined log format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    substring_index,
    try_to_timestamp,
    unix_millis,
    when,
)

# Combined log format regex and the names of its nine capture groups. The IP address is optional.
LOG_LINE_PATTERN = (
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) '
    r'"(.*?)" "(.*?)"'
)
LOG_FIELDS = (
    "ip",
    "client",
    "user",
    "date_time",
    "request",
    "status",
    "bytes",
    "referer",
    "agent",
)

_LOG_TIME_PATTERN = r"\A\[\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]\z"
_LOG_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss xx']'"


def extract_log_fields(line: Column) -> Column:
    """Return the nine fields of a fully matching line, or a shorter array or null otherwise.

    No capture group can contain a newline, so it is a safe delimiter for extracting all groups in
    a single regex pass.
    """
    replacement = "\n".join(f"${group}" for group in range(1, len(LOG_FIELDS) + 1))
    is_candidate = line.endswith('"') & ~line.contains("\n")
    return when(
        is_candidate,
        split(regexp_replace(line, rf"\A{LOG_LINE_PATTERN}\z", replacement), "\n"),
    )


def parse_log_time_ms(date_time: Column) -> Column:
    """Parse a timestamp like [31/Dec/2023:18:53:06 -0500] to epoch ms, or null if invalid."""
    parsed = try_to_timestamp(date_time, lit(_LOG_TIME_FORMAT))
    return when(date_time.rlike(_LOG_TIME_PATTERN), unix_millis(parsed))


def extract_request_path(request: Column) -> Column:
    """Return the path of a request line without its query string, or null if missing."""
    path = substring_index(get(split(request, " ", 3), 1), "?", 1)
    return nullif(path, lit(""))


def parse_response_bytes(size: Column) -> Column:
    """Parse the response size, defaulting to 0 for '-' or anything other than 1 to 15 digits."""
    return when(size.rlike(r"\A[0-9]{1,15}\z"), size.try_cast("bigint")).otherwise(0)
