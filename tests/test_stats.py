"""Statistics against brute-force computations in numpy on the same rows."""

import math

import numpy as np
import pytest

from roadair.plans import jobs


@pytest.fixture(scope="module")
def silver_pdf(spark, sf0001):
    return jobs.silver_all(spark, sf0001).toPandas()


def _clip(values, k=3):
    x = np.array(values, dtype=float)
    keep = np.ones(len(x), dtype=bool)
    rounds = 0
    while True:
        m, s = x[keep].mean(), x[keep].std()
        out = keep & (np.abs(x - m) > k * s)
        if not out.any():
            return m, s, int(keep.sum()), int((~keep).sum()), rounds
        keep &= ~out
        rounds += 1


def test_sigma_clipping(spark, sf0001, silver_pdf):
    got = {r.sensor_id: r for r in jobs.co2_sigma_clipped_baseline(spark, sf0001).collect()}
    pdf = silver_pdf[silver_pdf.co2_level_ppm.notna()]
    assert set(got) == set(pdf.sensor_id.unique())
    for sensor, grp in pdf.groupby("sensor_id"):
        m, s, kept, removed, rounds = _clip(grp.co2_level_ppm.tolist())
        r = got[sensor]
        assert (r.kept, r.removed, r.rounds) == (kept, removed, rounds), sensor
        assert math.isclose(r.baseline_mean, m, rel_tol=1e-9)
        assert math.isclose(r.baseline_sd, s, rel_tol=1e-7, abs_tol=1e-9)


def test_regression(spark, sf0001, silver_pdf):
    got = {r.term: r for r in jobs.co2_traffic_regression(spark, sf0001).collect()}
    pdf = silver_pdf[silver_pdf.average_speed_kmh.notna() & silver_pdf.co2_level_ppm.notna()]
    x = np.column_stack([np.ones(len(pdf)), pdf.vehicle_count.astype(float), pdf.average_speed_kmh.astype(float)])
    coef, *_ = np.linalg.lstsq(x, pdf.co2_level_ppm.astype(float).to_numpy(), rcond=None)
    for term, want in zip(("intercept", "vehicle_count", "average_speed_kmh"), coef):
        assert math.isclose(got[term].coefficient, want, rel_tol=1e-6, abs_tol=1e-9)
        assert got[term].rows == len(pdf)


def _rank_ok(values, got, q):
    v = np.sort(np.array(values, dtype=float))
    n = len(v)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_co2_quantiles_within_rank_error(spark, sf0001, silver_pdf):
    pdf = silver_pdf[silver_pdf.event_timestamp.notna() & silver_pdf.co2_level_ppm.notna()].copy()
    pdf["day"] = pdf.event_timestamp.dt.date
    groups = {k: g.co2_level_ppm.tolist() for k, g in pdf.groupby(["sensor_id", "day"])}
    rows = jobs.co2_quantiles_approx(spark, sf0001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.sensor_id, r.day)]
        assert r.readings == len(vals)
        assert _rank_ok(vals, r.p50_co2, 0.5) and _rank_ok(vals, r.p95_co2, 0.95)


def test_delay_quantiles_ordered(spark, sf0001):
    for r in jobs.arrival_delay_quantiles_approx(spark, sf0001).collect():
        assert r.p50_s <= r.p90_s <= r.p99_s


def test_distinct_sensors_close(spark, sf0001, silver_pdf):
    pdf = silver_pdf[silver_pdf.event_timestamp.notna()].copy()
    pdf["city"] = pdf.sensor_id.str.extract(r"^SENSOR_(\S+)_[0-9]+$", expand=False)
    pdf["day"] = pdf.event_timestamp.dt.date
    exact = pdf.groupby([pdf.city.fillna("<none>"), "day"]).sensor_id.nunique().to_dict()
    for r in jobs.distinct_sensors_approx(spark, sf0001).collect():
        d = exact[(r.city if r.city is not None else "<none>", r.day)]
        assert abs(r.sensors - d) <= 0.05 * d and r.sensors <= r.readings
