"""Sensor ids and the city encoded in them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sensor id reads SENSOR_<city>_<digits>; the city may itself contain underscores.
CITY_ID_PATTERN = r"^SENSOR_(\P{IsWhite_Space}+)_[0-9]+\z"


def silver_id(c: Column | str) -> Column:
    """The id silver keeps: upper-cased by Unicode rules, white space left as sent."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def city_of(c: Column | str) -> Column:
    """The text between 'SENSOR_' and the last underscore of a well-formed id, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(CITY_ID_PATTERN), F.regexp_extract(c, CITY_ID_PATTERN, 1))
