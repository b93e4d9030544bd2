"""Model jobs against NumPy least squares on the same rows."""

import numpy as np
import pandas as pd
import pytest

from citylink.plans import models
from citylink.plans import queries as q
from citylink.plans import weather_tables as wt
from citylink.plans import zone_tables as zt
from citylink.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return Study(spark, small_dir)


def ols_fitted(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x @ beta, beta


def test_linear_fit_mse_matches_numpy(spark, small_dir, study):
    facts = wt.hourly_trip_facts(study.screened_trips, study.weather).toPandas()
    facts = facts.dropna(subset=models.LINEAR_FEATURES)
    x = facts[models.LINEAR_FEATURES].to_numpy(float)
    y = facts["n_pickups_hour"].to_numpy(float)
    fitted, beta = ols_fitted(x, y)
    got = q.linear_fit_mse(spark, small_dir).first()
    assert got.n_rows == len(y)
    assert np.allclose([got.coef_total_amount, got.coef_passenger_count, got.coef_trip_distance],
                       beta, rtol=1e-6, atol=1e-9)
    assert np.isclose(got.mse, np.mean((y - fitted) ** 2), rtol=1e-6)


def test_demand_model_fitted_values_match_numpy(spark, small_dir, study):
    facts = wt.hourly_trip_facts(study.screened_trips, study.weather)
    rows = models.demand_rows(facts).toPandas()
    hod = pd.get_dummies(rows["hour_of_day"], prefix="h", dtype=float)
    zone = pd.get_dummies(rows["zone_level"], prefix="z", dtype=float)
    x = np.column_stack([np.ones(len(rows)), hod.to_numpy(), zone.to_numpy(),
                         rows[models.DEMAND_NUMERIC].to_numpy(float)])
    fitted, _ = ols_fitted(x, rows["label"].to_numpy(float))
    rows["want"] = fitted
    got = q.fit_demand_model(spark, small_dir).toPandas()
    keys = ["year", "month", "hour", "pickup_location_id", "station", "payment_type"]
    merged = got.merge(rows[keys + ["want"]], on=keys, how="inner")
    assert len(merged) == len(rows) == len(got)
    assert np.allclose(merged["prediction"], merged["want"], atol=1e-5)


def test_borough_trend_matches_numpy(spark, small_dir, study):
    got = q.borough_trend(spark, small_dir).toPandas()
    panel = zt.zone_year_panel(study.located_trips, study.located_complaints,
                               zt.zone_dimension(study.zone_lookup)).toPandas()
    assert len(got) > 0
    for borough, part in got.groupby("borough"):
        src = panel.merge(part[["year", "zone_id"]], on=["year", "zone_id"])
        x = np.log10(src["n_pickups"].to_numpy(float))
        y = src["n_complaints"].to_numpy(float)
        if len(np.unique(x)) < 4:
            assert part["fitted"].isna().all()
            continue
        want = np.polyval(np.polyfit(x, y, 3), x)
        pred = part.merge(src.assign(want=want)[["year", "zone_id", "want"]], on=["year", "zone_id"])
        assert np.allclose(pred["fitted"], pred["want"], atol=1e-6 * max(1, np.abs(y).max()))


def natural_spline_basis(x, knots):
    k1, k2, k3 = knots

    def d(k):
        return (np.maximum(x - k, 0) ** 3 - np.maximum(x - k3, 0) ** 3) / (k3 - k)
    return np.column_stack([np.ones_like(x), x, d(k1) - d(k2)])


def test_rain_trend_matches_numpy(spark, small_dir):
    got = q.rain_trend(spark, small_dir).toPandas()
    panel = q.rain_split_panel(spark, small_dir).toPandas()
    for (borough, rainy), part in got.groupby(["borough", "is_rainy"]):
        src = panel[(panel.borough == borough) & (panel.is_rainy == rainy)
                    & panel.n_complaints.notna() & (panel.n_pickups > 0)]
        x = np.log10(src["n_pickups"].to_numpy(float))
        y = src["n_complaints"].to_numpy(float)
        knots = (x.min(), np.median(x), x.max())
        if len(np.unique(x)) < 3 or knots[1] in (knots[0], knots[2]):
            assert part["fitted"].isna().all()
            continue
        fitted, _ = ols_fitted(natural_spline_basis(x, knots), y)
        want = src.assign(want=fitted)[["year", "zone_id", "want"]]
        pred = part.merge(want, on=["year", "zone_id"])
        assert len(pred) == len(src)
        assert np.allclose(pred["fitted"], pred["want"], atol=1e-6 * max(1, np.abs(y).max()))


def test_compare_feature_sets_matches_numpy(spark, small_dir, study):
    panel = zt.zone_year_panel(study.located_trips, study.located_complaints,
                               zt.zone_dimension(study.zone_lookup))
    rows = models.feature_rows(panel, study.table("zone_demographics")).toPandas()
    got = {r.feature_set: r for r in q.compare_feature_sets(spark, small_dir).collect()}
    for name, cols in models.FEATURE_SETS.items():
        x = np.column_stack([np.ones(len(rows)), rows[cols].to_numpy(float)])
        y = rows["label"].to_numpy(float)
        err = np.zeros(len(rows))
        for fold in range(models.N_FOLDS):
            test = rows["fold"].to_numpy() == fold
            if test.any():
                _, beta = ols_fitted(x[~test], y[~test])
                err[test] = (y[test] - x[test] @ beta) ** 2
        assert got[name].n_rows == len(rows)
        assert np.isclose(got[name].mse, err.mean(), rtol=1e-6)
