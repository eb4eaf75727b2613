"""Text and log-field expressions (native Spark, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five leading fields of a space-delimited log line.  Fields after the
# fifth are ignored; the line layout is
# ``svc event ADDR<TAB>uUSER YYYY-MM-DD HH:MM:SS path status bytes "agent"``.
DELIMITED_FIELDS = ["_c0", "_c1", "_c2", "_c3", "_c4"]
_FIELD = r'(?:"[^"]*"?[^ ]*|[^ ]*)'

# A log time written as two fields, date then clock.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def raw_tokens(line: Column | str) -> Column:
    """Split on the single space, keeping every piece.

    Doubled, leading and trailing spaces give empty pieces, and an empty line
    gives one empty piece.  Tabs and punctuation stay inside tokens.
    """
    line = _c(line)
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.split(line, " ", -1))


def words(line: Column | str) -> Column:
    """Non-empty single-space pieces of a line."""
    return F.filter(raw_tokens(line), lambda t: t != "")


def lowercase(text: Column | str) -> Column:
    """Full Unicode lower-casing (final sigma, dotted capital I), no normalization."""
    return F.lower(_c(text))


def split_item(field: Column | str) -> Column:
    """Text before the first tab (the whole field when it has none)."""
    return F.get(F.split(_c(field), "\t", 2), 0)


def is_blank(line: Column | str) -> Column:
    """Empty or whitespace-only line."""
    return _c(line).rlike(r"^\s*\z")


def delimited_fields(line: Column | str) -> Column:
    """Struct of the first five space-separated fields of a log line.

    A field starting with a double quote runs to the closing quote, or to the end
    of the line without one, and may hold spaces; the quotes are removed.  A
    backslash has no meaning.  Empty and missing fields are null.  Only the
    leading fields are read, however many follow.  Patterns are only used on lines
    that have a quoted field among them.
    """
    start = F.substring_index(_c(line), " ", len(DELIMITED_FIELDS))
    quoted = start.startswith('"') | start.contains(' "')
    fields = F.when(quoted, _quoted_fields(line)).otherwise(F.split(start, " ", -1))
    # one struct from one array: the lambda keeps the array from being computed for each field
    named = F.transform(F.array(fields), lambda a: F.struct(*(F.nullif(F.get(a, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(DELIMITED_FIELDS))))
    return F.get(named, F.lit(0))


def _quoted_fields(line: Column | str) -> Column:
    """Text of the leading fields of a line as an array, without their quotes."""
    head = F.regexp_extract(_c(line), rf"\A(?:{_FIELD}(?: |\z)){{1,{len(DELIMITED_FIELDS)}}}", 0)
    pieces = F.regexp_extract_all(head, F.lit(rf"({_FIELD})(?: |\z)"), F.lit(1))
    return F.transform(pieces, lambda f: F.regexp_replace(f, r'\A"([^"]*)"?', "$1"))


def log_time(date_field: Column | str, clock_field: Column | str) -> Column:
    """Timezone-free time from a 'YYYY-MM-DD' field and an 'HH:MM:SS' field."""
    text = F.concat_ws(" ", _c(date_field), _c(clock_field))
    both = _c(date_field).isNotNull() & _c(clock_field).isNotNull()
    return F.when(both & text.rlike(LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timezone-free time (no zone applied)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))
