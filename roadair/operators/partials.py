"""Gold measures from partial sums that can be stored and added up later, in any order and grouping.

Sums of speeds are exact decimals, with double sums beside them for values
beyond the decimal's range, so that no reading is left out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadair.functions.rounding import SPEED_DECIMAL
from roadair.operators.gold import CO2_THRESHOLD

SPEED_SUM = "decimal(38,18)"
PARTS_SCHEMA = (f"readings BIGINT, vehicles BIGINT, speed_sum {SPEED_SUM}, speed_n BIGINT, speed_total DOUBLE, speed_rows BIGINT, "
                "co2_sum BIGINT, co2_n BIGINT")
PARTS = [field.split()[0] for field in PARTS_SCHEMA.split(", ")]


def partial_sums(silver: DataFrame, *keys: str | Column) -> DataFrame:
    """Sums and counts of silver rows per key."""
    speed = F.when(~F.isnan("average_speed_kmh"), F.col("average_speed_kmh"))
    exact = speed.try_cast(SPEED_DECIMAL)
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vehicle_count").cast("bigint")).alias("vehicles"),
        F.try_sum(exact).cast(SPEED_SUM).alias("speed_sum"), F.count(exact).alias("speed_n"), F.sum(speed).alias("speed_total"),
        F.count(speed).alias("speed_rows"), F.sum(F.col("co2_level_ppm").cast("bigint")).alias("co2_sum"), F.count("co2_level_ppm").alias("co2_n"))


def added_up(parts: DataFrame, *keys: str | Column, also: Iterable[Column] = ()) -> DataFrame:
    """Partial sums of the same key as one, with further aggregates beside them."""
    # Where one part's exact sum is missing because it was too large, so is the sum of all.
    lost = F.count_if((F.col("speed_n") > 0) & F.col("speed_sum").isNull()) > 0
    total = {name: F.sum(name) for name in PARTS} | {"speed_sum": F.when(~lost, F.try_sum("speed_sum")).cast(SPEED_SUM)}
    return parts.groupBy(*keys).agg(*[t.alias(n) for n, t in total.items()], *also)


def measures(threshold: float = CO2_THRESHOLD) -> list[Column]:
    """The gold measures of rows that hold all sums of their period."""
    exact = (F.col("speed_n") == F.col("speed_rows")) & F.col("speed_sum").isNotNull()
    speed = (F.when(F.col("speed_rows") == 0, F.lit(None)).when(exact, F.round(F.col("speed_sum") / F.col("speed_n"), 1).cast("double"))
             .otherwise(F.round(F.col("speed_total") / F.col("speed_rows"), 1)))
    co2 = F.expr("CASE WHEN co2_n > 0 THEN CAST(signum(co2_sum) * ((2 * abs(co2_sum) + co2_n) div (2 * co2_n)) AS DOUBLE) END")
    alert = F.when((F.col("co2_n") > 0) & (F.col("co2_sum") > F.lit(threshold) * F.col("co2_n")), 1).otherwise(0)
    return [F.col("vehicles").alias("total_vehicles"), speed.alias("avg_speed_kmh"), co2.alias("avg_co2_level"),
            alert.cast("int").alias("is_critical_co2_alert")]
