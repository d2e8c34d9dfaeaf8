"""Parse the raw text fields of a reading into typed values.

Every parser returns NULL for text it cannot read instead of raising, so one
bad reading never fails a micro-batch. The accepted forms are:

* integers: optional sign and decimal digits, surrounding white space ignored;
* numbers: plain or exponent decimal notation, finite only;
* timestamps: ``yyyy-mm-dd``, ``T`` or one space, ``hh:mm:ss``, an optional
  fraction, then optionally ``Z`` or ``+hh:mm``/``-hh:mm``; no zone means UTC.
  Impossible dates and times (30 February, 24:00:00) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
TIMESTAMP_TEXT = (r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
                  r"(Z|[+-][0-9]{2}:[0-9]{2})?\s*$")
BLANK_TEXT = r"^\s*$"
WHITE_SPACE = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for a non-null text that is empty or white space only."""
    return _col(c).rlike(BLANK_TEXT)


def parse_int(c: Column | str, low: int = INT_MIN, high: int = INT_MAX) -> Column:
    """Whole number within [low, high] as INT, else NULL ('12.7', '1e2', '' and overflow are NULL).

    Spark's own text-to-INT conversion also strips control characters, so the
    form is checked beside it.
    """
    c = _col(c)
    value = F.when(c.rlike(INT_TEXT), c.try_cast("int"))
    if (low, high) == (INT_MIN, INT_MAX):
        return value
    return F.when(value.between(low, high), value)


def parse_count(c: Column | str) -> Column:
    """A vehicle count: a whole number from 0 to the INT maximum, else NULL."""
    return parse_int(c, 0, INT_MAX)


def parse_number(c: Column | str) -> Column:
    """A finite decimal number as DOUBLE, else NULL (empty, junk, NaN and infinities are NULL)."""
    c = _col(c)
    value = c.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(c.rlike(NUMBER_TEXT) & finite, value)


def _trimmed(c: Column) -> Column:
    """Strip surrounding white space (space, tab, line breaks, form feed, vertical tab)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_timestamp(c: Column | str) -> Column:
    """Event time as TIMESTAMP (UTC instant); text without a zone is read as UTC.

    One pattern match checks the form; the conversion itself is Spark's, with
    ``Z`` appended when the text names no zone, so the session time zone plays no part.
    """
    c = _col(c)
    text = _trimmed(c)
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(c.rlike(TIMESTAMP_TEXT),
                  F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))


def event_date(c: Column | str) -> Column:
    """The calendar date as written in the timestamp text (the local date when it has an offset).

    NULL whenever the whole timestamp does not parse.
    """
    c = _col(c)
    written = F.substring(_trimmed(c), 1, 10).try_cast("date")
    return F.when(parse_timestamp(c).isNotNull(), written)


# The same rules as SQL text, for SQL over a named (streaming) view. Arguments are column names.

def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_trimmed(c: str) -> str:
    return f"trim(BOTH concat(' ', char(9), char(10), char(13), char(12), char(11)) FROM {c})"


def int_sql(c: str, low: int = INT_MIN, high: int = INT_MAX) -> str:
    form = f"{c} RLIKE {_sql_literal(INT_TEXT)}"
    if (low, high) == (INT_MIN, INT_MAX):
        return f"CASE WHEN {form} THEN TRY_CAST({c} AS INT) END"
    return f"CASE WHEN {form} AND TRY_CAST({c} AS INT) BETWEEN {low} AND {high} THEN TRY_CAST({c} AS INT) END"


def count_sql(c: str) -> str:
    return int_sql(c, 0, INT_MAX)


def number_sql(c: str) -> str:
    v = f"TRY_CAST({c} AS DOUBLE)"
    return (f"CASE WHEN {c} RLIKE {_sql_literal(NUMBER_TEXT)} AND NOT isnan({v}) "
            f"AND abs({v}) < CAST('Infinity' AS DOUBLE) THEN {v} END")


def timestamp_sql(c: str) -> str:
    t = _sql_trimmed(c)
    return (f"CASE WHEN {c} RLIKE {_sql_literal(TIMESTAMP_TEXT)} THEN TRY_CAST(CASE WHEN endswith({t}, 'Z') "
            f"OR substring({t}, -6, 1) IN ('+', '-') THEN {t} ELSE concat({t}, 'Z') END AS TIMESTAMP) END")


def event_date_sql(c: str) -> str:
    return f"CASE WHEN ({timestamp_sql(c)}) IS NOT NULL THEN TRY_CAST(substring({_sql_trimmed(c)}, 1, 10) AS DATE) END"
