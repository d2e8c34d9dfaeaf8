"""Reference SQL for DuckDB over the same tables (registered as views named ``readings``,
``silver_traffic``, ``landing_files``, ``events``): an independent statement of what each
report returns, used by the tests to check the Spark jobs row for row.

Clock columns (``processed_at``, ``updated_at``) are left out.
"""

# Text forms silver accepts, as in roadair.functions.parsing.
_TS = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?\s*$"
_INT = r"^\s*([+-]?[0-9]+)\s*$"
_NUM = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{_INT}') THEN try_cast(regexp_extract({c}, '{_INT}', 1) AS HUGEINT) END)"


def _num(c: str) -> str:
    v = f"try_cast(regexp_extract({c}, '{_NUM}', 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, '{_NUM}') AND isfinite({v}) THEN {v} END)"


def _ts(c: str) -> str:
    text = (f"regexp_extract({c}, '{_TS}', 1) || 'T' || regexp_extract({c}, '{_TS}', 2) || "
            f"coalesce(nullif(regexp_extract({c}, '{_TS}', 3), ''), 'Z')")
    return f"(CASE WHEN regexp_matches({c}, '{_TS}') THEN try_cast({text} AS TIMESTAMPTZ) END)"


def _in_int(c: str, low: int) -> str:
    return f"(CASE WHEN {_int(c)} BETWEEN {low} AND 2147483647 THEN CAST({_int(c)} AS INTEGER) END)"


def silver_sql(source: str, extra: str = "") -> str:
    """Silver rows made from any relation of raw bronze text readings."""
    return f"""
SELECT upper(sensor_id) AS sensor_id,
       {_ts('timestamp')} AS event_timestamp,
       {_in_int('vehicle_count', 0)} AS vehicle_count,
       {_num('average_speed_kmh')} AS average_speed_kmh,
       {_in_int('co2_level_ppm', -2147483648)} AS co2_level_ppm,
       CASE WHEN {_ts('timestamp')} IS NOT NULL THEN try_cast(regexp_extract(timestamp, '{_TS}', 1) AS DATE) END
         AS event_date{', ' + extra if extra else ''}
FROM {source}
WHERE sensor_id IS NOT NULL AND {_in_int('vehicle_count', 0)} IS NOT NULL
"""


# Silver rows made from bronze readings.
SILVER_FROM_READINGS_SQL = silver_sql("readings", "humidity_pct, ingested_at, source_file")

_SILVER_COLS = "sensor_id, event_timestamp, vehicle_count, average_speed_kmh, co2_level_ppm, event_date"

# Silver history plus silver rows made from readings.
SILVER_ALL_SQL = f"""
SELECT {_SILVER_COLS} FROM silver_traffic
UNION ALL
SELECT {_SILVER_COLS} FROM ({SILVER_FROM_READINGS_SQL})
"""


def _round_units(total_units: str, n: str, unit_digits: int, digits: int) -> str:
    """Exact half-away rounding of (total_units * 10^-unit_digits) / n to `digits` places."""
    u = 10 ** (unit_digits - digits)
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({total_units}) * ((2 * abs({total_units}) + {n} * {u}) // "
            f"(2 * {n} * {u})) AS DOUBLE) / {10 ** digits} END")


def _dec_units(c: str) -> str:
    # A double as its shortest decimal text, in units of 1e-10.
    return f"CAST(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"


def exact_mean_double(c: str, digits: int) -> str:
    return _round_units(f"sum({_dec_units(c)})", f"count({c})", 10, digits)


def exact_mean_int(c: str, digits: int) -> str:
    return _round_units(f"sum(CAST({c} AS HUGEINT))", f"count({c})", 0, digits) if digits == 0 else \
        _round_units(f"sum(CAST({c} AS HUGEINT) * {10 ** digits})", f"count({c})", digits, digits)


def _window(c: str, minutes: int) -> str:
    us = minutes * 60_000_000
    return f"make_timestamp((epoch_us({c}) // {us}) * {us})"


def gold_sql(silver_sql: str) -> str:
    """Gold windows over any silver row set."""
    return f"""
SELECT sensor_id, {_window('event_timestamp', 5)} AS window_start,
       {_window('event_timestamp', 5)} + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles,
       {exact_mean_double('average_speed_kmh', 1)} AS avg_speed_kmh,
       {exact_mean_int('co2_level_ppm', 0)} AS avg_co2_level,
       CASE WHEN count(co2_level_ppm) > 0 AND sum(co2_level_ppm) > 450 * count(co2_level_ppm) THEN 1 ELSE 0 END
         AS is_critical_co2_alert,
       sum(CAST(co2_level_ppm AS HUGEINT)) AS co2_sum, count(co2_level_ppm) AS co2_n
FROM ({silver_sql}) s
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""


GOLD_COLUMNS_SQL = _GOLD_COLS = ("sensor_id, window_start, window_end, total_vehicles, avg_speed_kmh, avg_co2_level, "
              "is_critical_co2_alert")
_CITY = r"^SENSOR_(\S+)_[0-9]+$"


def _city(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{_CITY}') THEN regexp_extract({c}, '{_CITY}', 1) END)"


def _day(c: str) -> str:
    return f"CAST(to_timestamp(epoch_us({c}) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE)"


GOLD_WINDOWS_FROM_READINGS_SQL = f"SELECT {_GOLD_COLS} FROM ({gold_sql(SILVER_FROM_READINGS_SQL)})"
GOLD_WINDOWS_SQL = f"SELECT {_GOLD_COLS} FROM ({gold_sql(SILVER_ALL_SQL)})"
_GOLD = f"({gold_sql(SILVER_ALL_SQL)})"

SILVER_TRANSFORM_SQL = f"SELECT {_SILVER_COLS} FROM ({SILVER_FROM_READINGS_SQL})"

ALERT_KPIS_SQL = f"""
SELECT sensor_id, count(*) AS windows, CAST(sum(is_critical_co2_alert) AS BIGINT) AS alert_windows,
       sum(is_critical_co2_alert) / count(*) AS alert_rate, max(avg_co2_level) AS peak_co2_level,
       CAST(sum(total_vehicles) AS BIGINT) AS total_vehicles
FROM {_GOLD} GROUP BY sensor_id
"""

HOURLY_TREND_SQL = f"""
SELECT {_window('window_start', 60)} AS hour_start, CAST(sum(total_vehicles) AS BIGINT) AS total_vehicles,
       {exact_mean_double('avg_co2_level', 1)} AS mean_window_co2, count(*) AS windows,
       CAST(sum(is_critical_co2_alert) AS BIGINT) AS alert_windows
FROM {_GOLD} GROUP BY ALL
"""

CITY_HEALTH_SQL = f"""
SELECT city, count(DISTINCT sensor_id) AS sensors, count(*) AS windows,
       CAST(sum(total_vehicles) AS BIGINT) AS total_vehicles,
       {exact_mean_double('avg_speed_kmh', 1)} AS mean_window_speed,
       CAST(sum(is_critical_co2_alert) AS BIGINT) AS alert_windows
FROM (SELECT *, {_city('sensor_id')} AS city FROM {_GOLD}) WHERE city IS NOT NULL GROUP BY city
"""

TOP_ALERT_SENSORS_SQL = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, sensor_id, alert_windows, windows FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY alert_windows DESC, windows DESC, sensor_id) AS rank
  FROM (SELECT {_city('sensor_id')} AS city, sensor_id, CAST(sum(is_critical_co2_alert) AS BIGINT) AS alert_windows,
               count(*) AS windows
        FROM {_GOLD} GROUP BY ALL)
  WHERE city IS NOT NULL AND alert_windows > 0)
WHERE rank <= 5
"""

LATEST_STATUS_SQL = f"""
SELECT sensor_id, window_start, total_vehicles, avg_speed_kmh, avg_co2_level, is_critical_co2_alert,
       CAST((epoch_us(max(window_end) OVER ()) - epoch_us(window_end)) // 60000000 AS BIGINT) AS lag_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY window_start DESC) AS rn FROM {_GOLD})
WHERE rn = 1
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT {_city('sensor_id')} AS city, CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS readings, {exact_mean_int('vehicle_count', 2)} AS avg_vehicles,
       {exact_mean_int('co2_level_ppm', 1)} AS avg_co2_level,
       count(*) FILTER (WHERE co2_level_ppm > 450) / nullif(count(co2_level_ppm), 0) AS share_above_450
FROM ({SILVER_ALL_SQL}) WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

HOURLY_ROLLUP_SQL = f"""
SELECT sensor_id, {_window('event_timestamp', 60)} AS hour_start, count(*) AS readings,
       CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles,
       {exact_mean_double('average_speed_kmh', 1)} AS avg_speed_kmh,
       {exact_mean_int('co2_level_ppm', 0)} AS avg_co2_level,
       count(*) FILTER (WHERE co2_level_ppm > 450) AS alert_readings
FROM ({SILVER_ALL_SQL}) WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

DAILY_CITY_ROLLUP_SQL = f"""
WITH d AS (
  SELECT {_city('sensor_id')} AS city, {_day('event_timestamp')} AS day, count(*) AS readings,
         count(DISTINCT sensor_id) AS sensors, CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles,
         {exact_mean_double('average_speed_kmh', 1)} AS avg_speed_kmh,
         {exact_mean_int('co2_level_ppm', 0)} AS avg_co2_level
  FROM ({SILVER_ALL_SQL}) WHERE event_timestamp IS NOT NULL GROUP BY ALL),
a AS (
  SELECT {_city('sensor_id')} AS city, CAST(window_start AS DATE) AS day, count(*) AS alert_windows
  FROM {_GOLD} WHERE is_critical_co2_alert = 1 GROUP BY ALL)
SELECT d.*, CAST(coalesce(a.alert_windows, 0) AS BIGINT) AS alert_windows
FROM d LEFT JOIN a ON d.city IS NOT DISTINCT FROM a.city AND d.day = a.day
"""

THRESHOLD_SENSITIVITY_SQL = f"""
SELECT CAST(t AS INTEGER) AS threshold, count(*) AS windows,
       count(*) FILTER (WHERE co2_sum > t * co2_n) AS alert_windows,
       count(DISTINCT sensor_id) FILTER (WHERE co2_sum > t * co2_n) AS sensors
FROM {_GOLD}, range(400, 501, 10) r(t) WHERE co2_n > 0 GROUP BY t
"""

ALERT_EPISODES_SQL = f"""
SELECT sensor_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       CAST(sum(total_vehicles) AS BIGINT) AS total_vehicles, max(avg_co2_level) AS peak_co2_level
FROM (SELECT *, sum(CASE WHEN prev_end = window_start THEN 0 ELSE 1 END)
                  OVER (PARTITION BY sensor_id ORDER BY window_start) AS ep
      FROM (SELECT *, lag(window_end) OVER (PARTITION BY sensor_id ORDER BY window_start) AS prev_end
            FROM {_GOLD} WHERE is_critical_co2_alert = 1))
GROUP BY sensor_id, ep
"""

CITY_ALERT_WINDOWS_SQL = f"""
SELECT city, window_start, count(*) AS sensors_reporting, CAST(sum(is_critical_co2_alert) AS BIGINT) AS sensors_alerting,
       CAST(sum(total_vehicles) AS BIGINT) AS total_vehicles, max(avg_co2_level) AS max_co2_level
FROM (SELECT *, {_city('sensor_id')} AS city FROM {_GOLD}) WHERE city IS NOT NULL GROUP BY ALL
"""

SPEED_CONGESTION_SQL = f"""
WITH g AS (SELECT *, CAST(avg_speed_kmh AS DECIMAL(18,1)) AS speed, epoch_us(window_start) // 3600000000 % 24 AS hour
           FROM {_GOLD} WHERE avg_speed_kmh IS NOT NULL),
     usual AS (SELECT sensor_id, hour, sum(speed) AS total, count(*) AS n FROM g GROUP BY ALL)
SELECT sensor_id, window_start, avg_speed_kmh, CAST(total AS DOUBLE) / n AS usual_speed_kmh, total_vehicles, avg_co2_level,
       is_critical_co2_alert
FROM g JOIN usual USING (sensor_id, hour) WHERE total > 0 AND CAST(speed * 10 AS HUGEINT) * 10 * n < CAST(total * 10 AS HUGEINT) * 7
"""

SENSOR_DIRECTORY_SQL = f"""
SELECT sensor_id, {_city('sensor_id')} AS city, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(*) AS readings, bool_or(has_h) AS has_humidity
FROM (SELECT sensor_id, event_timestamp, false AS has_h FROM silver_traffic
      UNION ALL SELECT sensor_id, event_timestamp, humidity_pct IS NOT NULL FROM ({SILVER_FROM_READINGS_SQL}))
GROUP BY sensor_id
"""

_DELAYS = f"""(SELECT *, epoch_us(ingested_at) - epoch_us(event_timestamp) AS d
  FROM ({SILVER_FROM_READINGS_SQL}) WHERE event_timestamp IS NOT NULL)"""

ARRIVAL_DELAY_REPORT_SQL = f"""
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE d > 300000000) AS late_5m,
       count(*) FILTER (WHERE d > 3600000000) AS late_1h, count(*) FILTER (WHERE d < 0) AS early,
       CAST(trunc(max(d) / 1000000) AS BIGINT) AS max_delay_s
FROM {_DELAYS} GROUP BY sensor_id
"""

WINDOW_COVERAGE_SQL = f"""
SELECT sensor_id, CAST(window_start AS DATE) AS day, count(*) AS windows, count(*) / 288 AS coverage,
       CAST(sum(total_vehicles) AS BIGINT) AS vehicles
FROM {_GOLD} GROUP BY ALL
"""

SILENCE_GAPS_SQL = f"""
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000 AS gap_minutes
FROM (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap_start, ts AS gap_end
      FROM (SELECT DISTINCT sensor_id, event_timestamp AS ts FROM ({SILVER_ALL_SQL}) WHERE event_timestamp IS NOT NULL))
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""

CO2_ANOMALIES_SQL = f"""
SELECT sensor_id, event_timestamp, co2_level_ppm, (co2_level_ppm - m) / s AS z
FROM (SELECT *, avg(co2_level_ppm) OVER (PARTITION BY sensor_id) AS m,
             stddev_pop(co2_level_ppm) OVER (PARTITION BY sensor_id) AS s,
             count(*) OVER (PARTITION BY sensor_id) AS n,
             sum(CAST(co2_level_ppm AS HUGEINT)) OVER (PARTITION BY sensor_id) AS sx,
             sum(CAST(co2_level_ppm AS HUGEINT) * co2_level_ppm) OVER (PARTITION BY sensor_id) AS sxx
      FROM ({SILVER_ALL_SQL}) WHERE co2_level_ppm IS NOT NULL)
WHERE (n * co2_level_ppm - sx) * (n * co2_level_ppm - sx) > 9 * (n * sxx - sx * sx)
"""

RANGE_OUTLIERS_SQL = f"""
SELECT sensor_id, rule, count(*) AS rows, arg_max(v, (dist, v)) AS worst FROM (
  SELECT sensor_id, 'vehicles_over_500' AS rule, CAST(vehicle_count AS DOUBLE) AS v, vehicle_count - 500.0 AS dist
  FROM ({SILVER_ALL_SQL}) WHERE vehicle_count > 500
  UNION ALL
  SELECT sensor_id, 'speed_out_of_range', average_speed_kmh,
         CASE WHEN average_speed_kmh < 0 THEN -average_speed_kmh ELSE average_speed_kmh - 200 END
  FROM ({SILVER_ALL_SQL}) WHERE average_speed_kmh < 0 OR average_speed_kmh > 200
  UNION ALL
  SELECT sensor_id, 'co2_out_of_range', CAST(co2_level_ppm AS DOUBLE),
         CASE WHEN co2_level_ppm < 250 THEN 250.0 - co2_level_ppm ELSE co2_level_ppm - 5000.0 END
  FROM ({SILVER_ALL_SQL}) WHERE co2_level_ppm < 250 OR co2_level_ppm > 5000)
GROUP BY ALL
"""

_REASON = f"""CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt_line'
  WHEN sensor_id IS NULL THEN 'missing_sensor_id'
  WHEN vehicle_count IS NULL THEN 'missing_count'
  WHEN {_int('vehicle_count')} IS NULL OR {_int('vehicle_count')} > 2147483647 THEN 'malformed_count'
  WHEN {_in_int('vehicle_count', 0)} IS NULL THEN 'negative_count' END"""

SILVER_REJECTS_SQL = f"""
SELECT * FROM (SELECT {_REASON} AS reason, * FROM readings) WHERE reason IS NOT NULL
"""


def _unparseable(field: str) -> str:
    if field == "timestamp":
        return f"{_ts(field)} IS NULL"
    if field in ("vehicle_count", "co2_level_ppm"):
        return f"{_in_int(field, -2147483648)} IS NULL"
    return f"{_num(field)} IS NULL"


VALUE_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, {f} AS raw_value, count(*) AS rows, count(DISTINCT source_file) AS files,
       min(ingested_at) AS first_ingested_at
FROM readings WHERE _corrupt_record IS NULL AND {f} IS NOT NULL AND {_unparseable(f)} GROUP BY ALL"""
    for f in ("timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm"))

FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_matches({f}, '^\\s*$')) AS blanks,
       count(*) FILTER (WHERE {f} IS NOT NULL AND NOT regexp_matches({f}, '^\\s*$') AND
                        {('false' if f == 'sensor_id' else _unparseable(f))}) AS unparseable,
       count(DISTINCT {f}) AS distinct_values, CAST(max(length({f})) AS INTEGER) AS max_chars
FROM readings"""
    for f in ("sensor_id", "timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm", "humidity_pct"))

ID_SPELLINGS_SQL = """
SELECT silver_id, raw_id, rows FROM (
  SELECT *, count(*) OVER (PARTITION BY silver_id) AS k
  FROM (SELECT upper(sensor_id) AS silver_id, sensor_id AS raw_id, count(*) AS rows
        FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL))
WHERE k >= 2
"""

DUPLICATE_READINGS_SQL = """
WITH f AS (SELECT sensor_id, timestamp, vehicle_count, average_speed_kmh, co2_level_ppm, source_file, count(*) AS n
           FROM readings WHERE _corrupt_record IS NULL GROUP BY ALL),
r AS (SELECT sensor_id, timestamp, vehicle_count, average_speed_kmh, co2_level_ppm, sum(n) AS rows, count(*) AS files,
             sum(n - 1) AS same_file FROM f GROUP BY ALL)
SELECT sensor_id, count(*) FILTER (WHERE rows > 1) AS repeated_readings,
       CAST(sum(same_file) AS BIGINT) AS same_file_repeats, CAST(sum(files - 1) AS BIGINT) AS resends,
       CAST(sum(rows - 1) AS BIGINT) AS extra_rows
FROM r GROUP BY sensor_id HAVING count(*) FILTER (WHERE rows > 1) > 0
"""

SILVER_BY_EVENT_DATE_SQL = f"""
SELECT event_date, count(*) AS rows, CAST(sum(vehicle_count) AS BIGINT) AS vehicles,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM ({SILVER_FROM_READINGS_SQL}) GROUP BY event_date
"""

SILVER_HISTORY_AS_LANDING_SQL = """
SELECT sensor_id, strftime(make_timestamp(epoch_us(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
       vehicle_count, average_speed_kmh, co2_level_ppm
FROM silver_traffic
"""


def _late_impact_sql() -> str:
    history = f"SELECT {_SILVER_COLS}, NULL::TIMESTAMPTZ AS ingested_at FROM silver_traffic"
    rows = f"({history} UNION ALL SELECT {_SILVER_COLS}, ingested_at FROM ({SILVER_FROM_READINGS_SQL}))"
    start = _window("event_timestamp", 5)
    flagged = (f"SELECT *, {start} AS w, coalesce(epoch_us(ingested_at) > epoch_us({start}) + 900000000, false) AS late "
               f"FROM {rows} WHERE event_timestamp IS NOT NULL")
    measures = ("total_vehicles", "avg_speed_kmh", "avg_co2_level", "is_critical_co2_alert")
    differs = " OR ".join(f"a.{m} IS DISTINCT FROM b.{m}" for m in measures)
    return f"""
WITH flagged AS ({flagged}),
     late AS (SELECT sensor_id, w, count(*) AS n FROM flagged WHERE late GROUP BY ALL)
SELECT a.sensor_id, CAST(a.window_start AS DATE) AS day, sum(l.n) AS late_readings,
       count(*) FILTER (b.sensor_id IS NOT NULL AND ({differs})) AS revised_windows,
       count(*) FILTER (b.sensor_id IS NULL) AS new_windows,
       sum(a.is_critical_co2_alert - coalesce(b.is_critical_co2_alert, 0)) AS alert_change
FROM ({gold_sql("SELECT * FROM flagged")}) a
JOIN late l ON l.sensor_id = a.sensor_id AND l.w = a.window_start
LEFT JOIN ({gold_sql("SELECT * FROM flagged WHERE NOT late")}) b ON b.sensor_id = a.sensor_id AND b.window_start = a.window_start
GROUP BY ALL
"""


# What late readings changed in gold, per sensor and day.
LATE_IMPACT_SQL = _late_impact_sql()

# Correlation of a city's traffic with its CO2 level 0 to 60 minutes later.
TRAFFIC_CO2_LAG_SQL = f"""
WITH cities AS (SELECT {_city('sensor_id')} AS city, window_start AS t, sum(total_vehicles) AS v, avg(avg_co2_level) AS c
                FROM ({GOLD_WINDOWS_SQL}) WHERE {_city('sensor_id')} IS NOT NULL GROUP BY ALL)
SELECT a.city, CAST(lag AS INTEGER) AS lag_minutes, count(b.c) AS pairs,
       CASE WHEN count(b.c) > 1 AND min(b.c) < max(b.c) AND min(a.v) FILTER (b.c IS NOT NULL) < max(a.v) FILTER (b.c IS NOT NULL)
            THEN corr(b.c, a.v) END AS correlation
FROM cities a CROSS JOIN range(0, 61, 5) lags(lag)
LEFT JOIN cities b ON b.city = a.city AND b.t = a.t + lag * INTERVAL 1 MINUTE
GROUP BY ALL
"""

# The first arrival of every distinct reading.
READINGS_ONCE_SQL = f"""
SELECT sensor_id, event_timestamp, vehicle_count, average_speed_kmh, co2_level_ppm, event_date,
       source_file AS first_file, ingested_at AS first_ingested_at
FROM ({SILVER_FROM_READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_timestamp, vehicle_count, average_speed_kmh, co2_level_ppm
                           ORDER BY ingested_at, source_file, event_date NULLS LAST) = 1
"""

PARTIAL_SUMS_SQL = " UNION ALL ".join(f"""
SELECT '{grain}' AS grain, sensor_id, {_window('event_timestamp', minutes)} AS period_start, count(*) AS readings,
       CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles, {exact_mean_double('average_speed_kmh', 1)} AS avg_speed_kmh,
       {exact_mean_int('co2_level_ppm', 0)} AS avg_co2_level,
       CASE WHEN count(co2_level_ppm) > 0 AND sum(co2_level_ppm) > 450 * count(co2_level_ppm) THEN 1 ELSE 0 END AS is_critical_co2_alert
FROM ({SILVER_ALL_SQL}) WHERE event_timestamp IS NOT NULL GROUP BY ALL
""" for grain, minutes in (("5 minutes", 5), ("1 hour", 60), ("1 day", 1440)))

PERIOD_COMPARISON_SQL = f"""
SELECT city, count(*) FILTER (now) AS windows, count(*) FILTER (NOT now) AS previous_windows,
       CAST(coalesce(sum(total_vehicles) FILTER (now), 0) AS BIGINT) AS total_vehicles,
       CAST(coalesce(sum(total_vehicles) FILTER (NOT now), 0) AS BIGINT) AS previous_vehicles,
       coalesce(sum(total_vehicles) FILTER (now), 0) / nullif(coalesce(sum(total_vehicles) FILTER (NOT now), 0), 0) AS vehicles_ratio,
       avg(is_critical_co2_alert) FILTER (now) AS alert_share, avg(is_critical_co2_alert) FILTER (NOT now) AS previous_alert_share
FROM (SELECT *, window_start >= TIMESTAMP '2025-03-03' AS now, {_city('sensor_id')} AS city FROM {_GOLD}
      WHERE window_start >= TIMESTAMP '2025-02-24' AND window_start < TIMESTAMP '2025-03-10')
GROUP BY city
"""

CO2_DRIFT_SQL = f"""
WITH levels AS (SELECT sensor_id, {_city('sensor_id')} AS city, hour_start, avg_co2_level FROM ({HOURLY_ROLLUP_SQL})
                WHERE avg_co2_level IS NOT NULL AND {_city('sensor_id')} IS NOT NULL),
offsets AS (SELECT sensor_id, city, epoch_us(hour_start) / 86400000000 - 20150 AS day,
                   avg_co2_level - median(avg_co2_level) OVER same AS gap, count(*) OVER same AS sensors
            FROM levels WINDOW same AS (PARTITION BY city, hour_start))
SELECT sensor_id, city, count(*) AS hours, avg(gap) AS mean_offset,
       CASE WHEN count(*) > 1 THEN covar_pop(gap, day) / var_pop(day) END AS drift_per_day
FROM offsets WHERE sensors >= 3 GROUP BY ALL
"""
