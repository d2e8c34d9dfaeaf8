"""Column expressions shared by every layer: text parsing, exact rounding, ids and time formats."""

from roadair.functions.ids import city_of, silver_id
from roadair.functions.parsing import (
    event_date,
    is_blank,
    parse_count,
    parse_int,
    parse_number,
    parse_timestamp,
)
from roadair.functions.rounding import decimal_mean, ratio_round_sql, round_ratio, speed_decimal
from roadair.functions.timefmt import iso_millis, utc_day, utc_hour_of_day

__all__ = [
    "city_of", "silver_id", "event_date", "is_blank", "parse_count", "parse_int", "parse_number",
    "parse_timestamp", "decimal_mean", "ratio_round_sql", "round_ratio", "speed_decimal", "iso_millis",
    "utc_day", "utc_hour_of_day",
]
