"""Reports over an empty silver table: no errors, and the threshold grid still has its eleven rows."""

from roadair.operators import dashboard, quality, rollups, stats
from roadair.operators.gold import window_metrics
from roadair.operators.silver import SILVER_SCHEMA


def test_reports_on_empty_silver(spark):
    silver = spark.createDataFrame([], SILVER_SCHEMA)
    gold = window_metrics(silver, with_sums=True)
    grid = rollups.threshold_sensitivity(gold).collect()
    assert [r.threshold for r in sorted(grid)] == list(range(400, 501, 10))
    assert all(r.windows == 0 and r.alert_windows == 0 and r.sensors == 0 for r in grid)
    for df in (dashboard.alert_kpis(gold), dashboard.trend(gold), dashboard.latest_status(gold),
               rollups.alert_episodes(gold), rollups.daily_city_rollup(silver),
               quality.silence_gaps(silver), stats.co2_anomalies(silver), stats.co2_quantiles(silver)):
        assert df.count() == 0
