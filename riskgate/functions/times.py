"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgate.functions.numbers import floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark JSON and CSV options for UTC timestamps with microsecond precision.
ISO_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_FULL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
# Matches timestamps that omit separators or trailing components. All-digit strings are treated as
# numbers, not dates.
_SHORT_TIME_PATTERN = (
    r"\A(?!\d+\z)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), width_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket(timestamp, HOUR) * HOUR)


def day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * DAY))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with microseconds and no time zone suffix."""
    json_array = F.to_json(F.array(timestamp), ISO_TIME_OPTIONS)
    return F.nullif(F.regexp_extract(json_array, '"(.*)Z"', 1), F.lit(""))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; return null if invalid.

    A plain cast would also accept strings such as ``2024`` or ``10:15``, and would interpret
    timestamps without an offset in the session time zone.
    """
    normalized = F.regexp_replace(text, _SHORT_TIME_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    zero_filled = F.regexp_replace(normalized, r"(?<=[T:.])(?!\d)", "0")
    with_offset = (
        F.when(text.rlike(_FULL_TIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(_FULL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_SHORT_TIME_PATTERN),
            F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z"),
        )
    )
    return with_offset.try_cast("timestamp")
