"""Statistics over silver readings: approximate quantiles and distinct counts, CO2 anomalies,
a sigma-clipped CO2 baseline and a least-squares CO2 model.

Approximate aggregates use mergeable sketches (quantile summaries, HyperLogLog++),
so partial results combine map-side and a hot sensor never lands whole in one task.
Exact statistics use integer or decimal sums, which are order-independent.
"""

from __future__ import annotations

from decimal import Decimal, getcontext
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadair.functions.ids import city_of
from roadair.functions.timefmt import utc_day

QUANTILE_ACCURACY = 10_000


def arrival_delay_quantiles(delays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC landing day: readings and approximate 50th, 90th and 99th percentile delay in seconds."""
    q = F.percentile_approx(F.col("delay_us") / F.lit(1_000_000.0), [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy(utc_day("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("day", "readings", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s")))


def co2_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sensor and UTC day: readings and approximate median and 95th percentile CO2."""
    rows = silver.where(F.col("event_timestamp").isNotNull() & F.col("co2_level_ppm").isNotNull())
    q = F.percentile_approx(F.col("co2_level_ppm").cast("double"), [0.5, 0.95], accuracy)
    return (rows.groupBy("sensor_id", utc_day("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("sensor_id", "day", "readings", F.col("q")[0].alias("p50_co2"), F.col("q")[1].alias("p95_co2")))


def distinct_sensors(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city and UTC day: readings and an estimate of distinct reporting sensors (never above readings)."""
    rows = silver.where(F.col("event_timestamp").isNotNull())
    return (rows.groupBy(city_of("sensor_id").alias("city"), utc_day("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("sensor_id", rsd).alias("est"))
            .select("city", "day", "readings", F.least("est", "readings").cast("bigint").alias("sensors")))


# For integer values x with n, S = sum(x), Q = sum(x^2) the test |x - m| > k*s reads
# (n*x - S)^2 > k^2 * (n*Q - S^2): exact in DECIMAL(38,0), with no floating-point cancellation.


def _outside(k: int) -> str:
    nx_s = "(CAST(n AS DECIMAL(38,0)) * x - s)"
    return f"({nx_s} * {nx_s}) > {k * k} * (CAST(n AS DECIMAL(38,0)) * q - s * s)"


def _moments(values: DataFrame, weight: str | None = None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1)
    x = F.col("x").cast("decimal(38,0)")
    return (values.groupBy("sensor_id")
            .agg(F.sum(w).cast("bigint").alias("n"), F.sum(x * w).cast("decimal(38,0)").alias("s"),
                 F.sum(x * x * w).cast("decimal(38,0)").alias("q")))


def _mean_sd() -> list:
    n = F.col("n").cast("double")
    mean = F.col("s").cast("double") / n
    var_n2 = (F.col("n").cast("decimal(38,0)") * F.col("q") - F.col("s") * F.col("s")).cast("double")
    return [mean.alias("mean"), (F.sqrt(var_n2) / n).alias("sd")]


def co2_anomalies(silver: DataFrame, k: int = 3) -> DataFrame:
    """Readings whose CO2 lies more than k population standard deviations from their sensor's mean."""
    values = silver.where(F.col("co2_level_ppm").isNotNull()).withColumn("x", F.col("co2_level_ppm"))
    # Per-sensor moments are one row per sensor; the join is planned as a broadcast when that is small.
    stats = _moments(values)
    joined = values.join(stats, "sensor_id").select("*", *_mean_sd())
    return (joined.where(F.expr(_outside(k)))
            .select("sensor_id", "event_timestamp", "co2_level_ppm",
                    ((F.col("x") - F.col("mean")) / F.col("sd")).alias("z")))


def sigma_clipped_baseline(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per sensor: CO2 mean and spread after repeatedly dropping values more than k deviations away.

    Rounds run over a histogram of (sensor, CO2 value, count) rather than over
    readings: CO2 is a whole number, so the histogram is small however many
    readings there are, and each round is one aggregation over it. Each round's
    state is checkpointed to the shared checkpoint folder to keep lineage short.
    A sensor stops changing after its first round that removes nothing.
    """
    from roadair.session import ensure_checkpointing
    ensure_checkpointing(silver.sparkSession)
    hist = (silver.where(F.col("co2_level_ppm").isNotNull())
            .groupBy("sensor_id", F.col("co2_level_ppm").alias("x")).agg(F.count(F.lit(1)).alias("c"))
            .withColumn("removed_in", F.lit(None).cast("int")))
    hist = hist.checkpoint()
    for round_no in count(1):  # each round but the last removes a value, so the rounds come to an end
        stats = _moments(hist.where(F.col("removed_in").isNull()), "c")
        marked = (hist.join(stats, "sensor_id", "left")
                  .withColumn("removed_in", F.when(F.col("removed_in").isNull() & F.expr(_outside(k)),
                                                   F.lit(round_no)).otherwise(F.col("removed_in")))
                  .select("sensor_id", "x", "c", "removed_in")).checkpoint()
        if marked.where(F.col("removed_in") == round_no).isEmpty():
            hist = marked
            break
        hist = marked
    kept = _moments(hist.where(F.col("removed_in").isNull()), "c")
    removed = (hist.groupBy("sensor_id")
               .agg(F.sum(F.when(F.col("removed_in").isNotNull(), F.col("c")).otherwise(0)).cast("bigint")
                    .alias("removed"),
                    F.count_distinct("removed_in").cast("int").alias("rounds")))
    return (kept.join(removed, "sensor_id").select("sensor_id", *[c.alias(n) for c, n in
                                                                 zip(_mean_sd(), ["baseline_mean", "baseline_sd"])],
                                                   F.col("n").alias("kept"), "removed", "rounds"))


def co2_traffic_regression(silver: DataFrame) -> DataFrame:
    """Ordinary least squares: co2 = a + b * vehicle_count + c * average_speed_kmh.

    One pass gathers exact decimal sums and cross-products; the 3x3 normal
    equations are then centred and solved in exact decimal arithmetic. If a
    speed lies beyond the decimal's range, all sums are taken over doubles.
    """
    rows = silver.where(F.col("average_speed_kmh").isNotNull() & F.col("co2_level_ppm").isNotNull())
    v = F.col("vehicle_count").cast("decimal(18,0)")
    s = F.col("average_speed_kmh").try_cast("decimal(18,6)")
    y = F.col("co2_level_ppm").cast("decimal(18,0)")
    sums = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("v"), F.sum(s).alias("s"), F.sum(y).alias("y"),
                    F.sum(v * v).alias("vv"), F.sum(s * s).alias("ss"), F.sum(v * s).alias("vs"),
                    F.sum(v * y).alias("vy"), F.sum(s * y).alias("sy"), F.count(s).alias("exact")).first()
    if sums["exact"] < sums["n"]:
        v, s, y = (F.col(c).cast("double") for c in ("vehicle_count", "average_speed_kmh", "co2_level_ppm"))
        sums = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("v"), F.sum(s).alias("s"), F.sum(y).alias("y"),
                        F.sum(v * v).alias("vv"), F.sum(s * s).alias("ss"), F.sum(v * s).alias("vs"),
                        F.sum(v * y).alias("vy"), F.sum(s * y).alias("sy")).first()
    coef = _solve_ols(sums.asDict())
    spark: SparkSession = silver.sparkSession
    n = int(sums["n"])
    return spark.createDataFrame([(term, coef.get(term), n) for term in ("intercept", "vehicle_count",
                                                                         "average_speed_kmh")],
                                 "term string, coefficient double, rows bigint")


def _solve_ols(t: dict) -> dict:
    getcontext().prec = 60
    n = Decimal(int(t["n"] or 0))
    if n == 0:
        return {}
    d = {k: Decimal(str(t[k] or 0)) for k in ("v", "s", "y", "vv", "ss", "vs", "vy", "sy")}
    svv = d["vv"] - d["v"] * d["v"] / n
    sss = d["ss"] - d["s"] * d["s"] / n
    svs = d["vs"] - d["v"] * d["s"] / n
    svy = d["vy"] - d["v"] * d["y"] / n
    ssy = d["sy"] - d["s"] * d["y"] / n
    det = svv * sss - svs * svs
    if det == 0:
        return {}
    b = (svy * sss - ssy * svs) / det
    c = (ssy * svv - svy * svs) / det
    a = (d["y"] - b * d["v"] - c * d["s"]) / n
    return {"intercept": float(a), "vehicle_count": float(b), "average_speed_kmh": float(c)}


def traffic_co2_lag(gold: DataFrame, longest_minutes: int = 60, step_minutes: int = 5) -> DataFrame:
    """Per city and delay, how closely the CO2 level follows the traffic that long before (Pearson correlation).

    Traffic is the vehicles of all the city's sensors in a window, CO2 the mean
    of their window means. ``correlation`` is NULL with fewer than two pairs
    or when one side never changes.
    """
    cities = (gold.withColumn("city", city_of("sensor_id")).where(F.col("city").isNotNull()).groupBy("city", "window_start")
              .agg(F.sum("total_vehicles").cast("double").alias("vehicles"), F.avg("avg_co2_level").alias("co2")))
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest_minutes), F.lit(step_minutes)))
    earlier = cities.select("city", "window_start", "vehicles", lags.alias("lag_minutes")).select(
        "city", "vehicles", "lag_minutes", (F.col("window_start") + F.make_dt_interval(mins=F.col("lag_minutes"))).alias("window_start"))
    pairs = earlier.join(cities.select("city", "window_start", "co2"), ["city", "window_start"], "left")
    paired = F.when(F.col("co2").isNotNull(), F.col("vehicles"))
    shared = F.try_divide(F.covar_pop(paired, "co2"), F.stddev_pop(paired) * F.stddev_pop("co2"))
    return (pairs.groupBy("city", "lag_minutes").agg(F.count("co2").alias("pairs"), shared.alias("r"))
            .select("city", "lag_minutes", "pairs",
                    F.when((F.col("pairs") > 1) & F.col("r").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))).alias("correlation")))
