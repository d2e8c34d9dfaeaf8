"""Models over gold windows and silver readings, with Spark ML.

* Sensor profiles: each sensor's 24-hour shape of traffic and CO2 (hour-of-day
  means, standardised per sensor so level does not matter, only shape),
  clustered with k-means; the number of clusters is picked by silhouette.
* Alert forecast: whether a sensor's next five-minute window will alert, from
  its recent windows (exact time offsets via range frames) and the time of
  day, with logistic regression trained on the earlier part of the time range
  and scored on the held-out later part.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadair.functions.ids import city_of
from roadair.functions.timefmt import utc_hour_of_day

HOURS = list(range(24))


def hourly_profiles(silver: DataFrame) -> DataFrame:
    """Per sensor: readings and 48 standardised hour-of-day means (vehicles v0..v23, CO2 c0..c23)."""
    timed = silver.where(F.col("event_timestamp").isNotNull())
    by_hour = (timed.groupBy("sensor_id", utc_hour_of_day("event_timestamp").alias("hour"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("vehicle_count").alias("veh"),
                    F.avg("co2_level_ppm").alias("co2")))
    wide = (by_hour.groupBy("sensor_id").pivot("hour", HOURS)
            .agg(F.first("veh").alias("v"), F.first("co2").alias("c"), F.first("n").alias("n")))
    readings = sum(F.coalesce(F.col(f"{h}_n"), F.lit(0)) for h in HOURS)
    stats = []
    for kind in ("v", "c"):
        cols = [F.col(f"{h}_{kind}") for h in HOURS]
        count = F.greatest(sum(F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(1))
        stats += [(sum(F.coalesce(c, F.lit(0.0)) for c in cols) / count).alias(f"{kind}_mean"), count.alias(f"{kind}_k")]
    wide = wide.select("*", readings.alias("readings"), *stats)
    sds = []
    for kind in ("v", "c"):
        mean = F.col(f"{kind}_mean")
        sq = sum(F.when(F.col(f"{h}_{kind}").isNotNull(), (F.col(f"{h}_{kind}") - mean) ** 2).otherwise(0.0)
                 for h in HOURS)
        sds.append(F.sqrt(sq / F.col(f"{kind}_k")).alias(f"{kind}_sd"))
    wide = wide.select("*", *sds)
    out = [F.col("sensor_id"), F.col("readings")]
    for kind in ("v", "c"):
        mean, sd = F.col(f"{kind}_mean"), F.col(f"{kind}_sd")
        # Hours without readings sit at the sensor's own mean (0 after standardising).
        out += [F.when(sd > 0, F.coalesce((F.col(f"{h}_{kind}") - mean) / sd, F.lit(0.0))).otherwise(0.0)
                .alias(f"{kind}{h}") for h in HOURS]
    return wide.select(*out)


def cluster_profiles(silver: DataFrame, k_values=(2, 3, 4, 5), seed: int = 7) -> DataFrame:
    """Cluster sensors by profile shape; returns one row per sensor with its cluster and peak hours."""
    profiles = hourly_profiles(silver).persist()
    features = [f"v{h}" for h in HOURS] + [f"c{h}" for h in HOURS]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(profiles).persist()
    # More clusters than distinct profiles cannot be fitted; skip such k.
    distinct_profiles = profiles.select(*features).distinct().count()
    best = None
    for k in k_values:
        if k >= distinct_profiles:
            break
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
        scored = model.transform(data)
        score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(scored)
        if best is None or score > best[0]:
            best = (score, k, scored)
    if best is None:
        scored, score, k = data.withColumn("cluster", F.lit(0)), float("nan"), 1
    else:
        score, k, scored = best
    peak_v = F.array_position(F.array(*[F.col(f"v{h}") for h in HOURS]),
                              F.array_max(F.array(*[F.col(f"v{h}") for h in HOURS]))) - 1
    peak_c = F.array_position(F.array(*[F.col(f"c{h}") for h in HOURS]),
                              F.array_max(F.array(*[F.col(f"c{h}") for h in HOURS]))) - 1
    return scored.select("sensor_id", city_of("sensor_id").alias("city"), F.col("cluster").cast("int"),
                         F.lit(k).alias("clusters"), F.lit(score).alias("silhouette"), "readings",
                         peak_v.cast("int").alias("peak_traffic_hour"), peak_c.cast("int").alias("peak_co2_hour"))


def window_features(gold: DataFrame, duration_s: int = 300) -> DataFrame:
    """Per gold window: its alert (label) and features from the windows just before it.

    Range frames over window start seconds pick windows at exact offsets, so a
    silent gap reads as missing rather than as the previous window. Gold holds
    one row per sensor and window, so each sensor's partition is bounded by its
    time span.
    """
    t = F.unix_seconds("window_start")
    w = Window.partitionBy("sensor_id").orderBy(t)

    def back(col, lo, hi, fn=F.avg):
        return fn(col).over(w.rangeBetween(-hi * duration_s, -lo * duration_s))

    hour = utc_hour_of_day("window_start")
    feats = gold.select(
        "sensor_id", "window_start", F.col("is_critical_co2_alert").alias("label"),
        F.coalesce(back("avg_co2_level", 1, 1), F.lit(0.0)).alias("co2_prev"),
        back("avg_co2_level", 1, 1).isNull().cast("double").alias("prev_missing"),
        F.coalesce(back("avg_co2_level", 1, 3), F.lit(0.0)).alias("co2_prev3"),
        F.coalesce(back("is_critical_co2_alert", 1, 3), F.lit(0.0)).alias("alert_rate_prev3"),
        F.coalesce(back("total_vehicles", 1, 1), F.lit(0.0)).cast("double").alias("vehicles_prev"),
        F.coalesce(back("avg_co2_level", 1, 12), F.lit(0.0)).alias("co2_prev_hour"),
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"), F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
    )
    return feats.withColumn("label", F.col("label").cast("double"))


FEATURES = ["co2_prev", "prev_missing", "co2_prev3", "alert_rate_prev3", "vehicles_prev", "co2_prev_hour",
            "hour_sin", "hour_cos"]


FORECAST_SCHEMA = ("sensor_id string, next_window_start timestamp, alert_probability double, predicted_alert int, "
                   "holdout_accuracy double, holdout_baseline_accuracy double, holdout_auc double")


def forecast_alerts(gold: DataFrame, holdout_share: float = 0.2, duration_s: int = 300) -> DataFrame:
    """Per sensor: probability that its next window alerts, with the model's hold-out quality.

    Forecasts and quality are NULL where there is no window to learn from.
    """
    gold = gold.persist()
    feats = window_features(gold, duration_s)
    span = gold.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if span["lo"] is None:  # no window, so no sensor has a next one
        gold.unpersist()
        return gold.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    cut = span["lo"] + (span["hi"] - span["lo"]) * (1 - holdout_share)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = assembler.transform(feats)
    train, test = data.where(F.col("window_start") < F.lit(cut)), data.where(F.col("window_start") >= F.lit(cut))
    latest = gold.groupBy("sensor_id").agg(F.max("window_start").alias("last_start"))
    if train.isEmpty() or test.isEmpty():
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in FORECAST_SCHEMA.split(", ")[2:])]
        return latest.select("sensor_id", (F.col("last_start") + F.expr(f"INTERVAL {duration_s} SECONDS")).alias("next_window_start"), *unknown)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    quality = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                         F.avg(((F.col("alert_rate_prev3") >= 0.5).cast("double") == F.col("label")).cast("double"))
                         .alias("base")).first()

    # Features of each sensor's next window: its latest window plus the time of day that follows.
    next_rows = latest.select("sensor_id", (F.col("last_start") + F.expr(f"INTERVAL {duration_s} SECONDS"))
                              .alias("window_start"),
                              F.lit(None).cast("double").alias("avg_co2_level"),
                              F.lit(0).alias("is_critical_co2_alert"), F.lit(None).cast("bigint").alias("total_vehicles"))
    probe = gold.select("sensor_id", "window_start", "avg_co2_level", "is_critical_co2_alert", "total_vehicles")
    upcoming = window_features(probe.unionByName(next_rows), duration_s).join(
        next_rows.select("sensor_id", "window_start"), ["sensor_id", "window_start"], "left_semi")
    predicted = model.transform(assembler.transform(upcoming))
    return predicted.select(
        "sensor_id", F.col("window_start").alias("next_window_start"),
        vector_to_array("probability")[1].alias("alert_probability"),
        F.col("prediction").cast("int").alias("predicted_alert"),
        F.lit(float(quality["acc"] or 0.0)).alias("holdout_accuracy"),
        F.lit(float(quality["base"] or 0.0)).alias("holdout_baseline_accuracy"),
        F.lit(float(auc)).alias("holdout_auc"))
