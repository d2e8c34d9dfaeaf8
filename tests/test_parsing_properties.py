"""Silver's text rules against a plain-Python statement of them, on generated (made-up) texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadair.functions import event_date, parse_count, parse_number, parse_timestamp

WS = " \t\n\r\f\v"


def py_count(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if 0 <= v <= 2**31 - 1 else None


def py_number(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
                r"(Z|([+-])([0-9]{2}):([0-9]{2}))?")


def py_timestamp(s):
    if s is None:
        return None
    m = TS.fullmatch(s.strip(WS))
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:7].ljust(6, "0")
    try:
        base = dt.datetime(y, mo, d, h, mi, se, int(frac))
    except ValueError:
        return None
    if m.group(9):
        off = dt.timedelta(hours=int(m.group(10)), minutes=int(m.group(11)))
        if off >= dt.timedelta(hours=18) or int(m.group(11)) > 59:
            return None
        base = base - off if m.group(9) == "+" else base + off
    return base


def py_date(s):
    return dt.date.fromisoformat(s.strip(WS)[:10]) if py_timestamp(s) is not None else None


digits = st.text("0123456789", min_size=1, max_size=4)
ints = st.one_of(st.integers(-10**11, 10**11).map(str), digits,
                 st.tuples(st.sampled_from(["", " ", "\t", "+", "-", " +"]), digits,
                           st.sampled_from(["", " ", ".0", "e1", "x", "\n"])).map("".join),
                 st.sampled_from(["", " ", "abc", "1_000", "٣"]), st.none())
numbers = st.one_of(st.floats(allow_nan=True, allow_infinity=True).map(repr), ints,
                    st.sampled_from(["7.", ".5", "1e400", "NaN", "-Infinity", "7d", "1.2.3"]))


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


stamps = st.one_of(st.tuples(
    st.sampled_from(["", " "]), st.integers(1970, 2030).map(str), st.just("-"), two(0, 13), st.just("-"), two(0, 32),
    st.sampled_from(["T", " ", "t"]), two(0, 25), st.just(":"), two(0, 60), st.just(":"), two(0, 61),
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+01:00", "-03:00", "+05:30", "+0100", "z", "+19:00"]), st.sampled_from(["", " "]),
).map("".join), st.sampled_from(["N/A", "", "2025-03-04", "2025-03-04T10:00Z", "unknown"]), st.none())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(c=st.lists(ints, min_size=50, max_size=50), n=st.lists(numbers, min_size=50, max_size=50),
       t=st.lists(stamps, min_size=50, max_size=50))
def test_rules_agree_with_plain_python(spark, c, n, t):
    df = spark.createDataFrame(list(zip(c, n, t)), "c string, n string, t string")
    rows = df.select("c", "n", "t", parse_count("c").alias("pc"), parse_number("n").alias("pn"),
                     parse_timestamp("t").alias("pt"), event_date("t").alias("pd")).collect()
    for r in rows:
        assert r.pc == py_count(r.c), r.c
        want = py_number(r.n)
        assert (r.pn is None and want is None) or r.pn == want, r.n
        got = None if r.pt is None else r.pt.replace(tzinfo=None)
        assert got == py_timestamp(r.t), r.t
        assert r.pd == py_date(r.t), r.t
