"""Time parsing and encoding as column expressions.

All results are Spark TIMESTAMPs (instants). Parsers never raise on bad text:
text that is not in the expected form gives NULL, so a job can quarantine
the row instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# `yyyy-MM-dd HH:mm:ss` exactly, as the history export writes it.
_HISTORY_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# ISO 8601 with milliseconds and a zone: `Z` or `+HH:MM` / `-HH:MM`.
_LIVE_TIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})\z"
# ISO 8601 with an optional fraction and a zone.
_ISO_ZONED_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_history_time(c) -> Column:
    """Strict `yyyy-MM-dd HH:mm:ss` UTC; any other text (blanks, fractions,
    a `T`, impossible dates) gives NULL. A cast reads a time some times as fast as
    a format pattern does, which counts in a long history."""
    s = _col(c)
    return F.when(s.rlike(_HISTORY_TIME_RE), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def parse_history_time_strict(c) -> Column:
    """As :func:`parse_history_time` but bad text raises an error."""
    s = _col(c)
    return F.when(s.isNull(), F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(parse_history_time(s), F.raise_error(F.concat(F.lit("bad time: "), s)).cast("timestamp"))
    )


def parse_iso_instant(c, millis_only: bool = False) -> Column:
    """ISO 8601 text with `Z` or a `+HH:MM` offset to an instant.

    With ``millis_only`` the fraction must have exactly three digits, as the
    live feed sends it. Text without a zone, junk and impossible dates give
    NULL.
    """
    s = _col(c)
    pattern = _LIVE_TIME_RE if millis_only else _ISO_ZONED_RE
    return F.when(s.rlike(pattern), s.try_cast("timestamp"))


def parse_live_time(c) -> Column:
    """The live feed's `sent_at`: `yyyy-MM-ddTHH:mm:ss.SSS` then a zone."""
    return parse_iso_instant(c, millis_only=True)


def epoch_seconds_to_ts(seconds) -> Column:
    """Fractional epoch seconds (a DECIMAL or DOUBLE column) to an instant,
    kept to the microsecond."""
    micros = F.round(_col(seconds).cast("decimal(38,9)") * F.lit(1_000_000), 0)
    return F.timestamp_micros(micros.try_cast("long"))


def variant_time(v) -> Column:
    """A decoded JSON time held as a variant: a number is epoch seconds, a
    string is ISO 8601 with a zone; anything else is NULL."""
    v = _col(v)
    kind = F.schema_of_variant(v)
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    as_number = epoch_seconds_to_ts(F.try_variant_get(v, "$", "decimal(38,9)"))
    as_double = epoch_seconds_to_ts(F.try_variant_get(v, "$", "double"))
    as_text = parse_iso_instant(F.try_variant_get(v, "$", "string"))
    return (
        F.when(is_number & kind.startswith("DOUBLE"), as_double)
        .when(is_number, as_number)
        .when(kind == "STRING", as_text)
    )


def days_between(ts, origin) -> Column:
    """Fractional days from ``origin`` to ``ts`` (both instants)."""
    return (F.unix_micros(_col(ts)) - F.unix_micros(_col(origin))).cast("double") / F.lit(float(MICROS_PER_DAY))


def days_since(ts, origin: str = "2024-01-01 00:00:00") -> Column:
    """Fractional days since a fixed UTC origin."""
    o = F.to_timestamp(F.lit(origin + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    return days_between(ts, o)


def to_epoch_nanos(ts, truncate: bool = False) -> Column:
    """Instant to nanoseconds since the epoch; ``truncate`` first drops the
    fraction of the second."""
    t = _col(ts)
    if truncate:
        return F.unix_seconds(t) * F.lit(1_000_000_000)
    return F.unix_micros(t) * F.lit(1000)


def seconds_to_nanos(c) -> Column:
    """Fractional epoch seconds to integer nanoseconds."""
    return (_col(c).cast("decimal(38,9)") * F.lit(1_000_000_000)).cast("long")


def utc_wall_clock(ts) -> Column:
    """The instant shifted so that formatting it in the session time zone
    shows its UTC wall-clock time (a no-op in a UTC session)."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def format_utc(ts, fmt: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(utc_wall_clock(ts), fmt)


def to_iso_utc(ts) -> Column:
    """UTC ISO text ending in `Z`, with six fraction digits only when the
    fraction is not zero."""
    t = _col(ts)
    wall = utc_wall_clock(t)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(wall, "SSSSSS")
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        frac == "000000", F.concat(whole, F.lit("Z"))
    ).otherwise(F.concat(whole, F.lit("."), frac, F.lit("Z")))


def seconds_to_iso(c) -> Column:
    """Epoch seconds to UTC ISO text ending in `Z`."""
    return to_iso_utc(epoch_seconds_to_ts(c))
