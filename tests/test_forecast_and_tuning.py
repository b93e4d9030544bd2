import datetime as dt

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline

from citylink.plans import forecast, models


def test_forecast_uses_only_earlier_months(spark):
    rng = np.random.default_rng(5)
    months = [dt.datetime(y, m, 15, 12) for y in range(2009, 2017) for m in range(1, 13)]
    counts = {(z, t): (int(rng.integers(0, 6)), int(rng.integers(0, 9))) for z in (1, 2, 3) for t in months}
    complaints = spark.createDataFrame([(z, t) for (z, t), (c, _) in counts.items() for _ in range(c)] + [(1, None)],
                                       "zone_id int, start_datetime timestamp_ntz")
    pickups = spark.createDataFrame([(z, t) for (z, t), (_, p) in counts.items() for _ in range(p)],
                                    "pickup_location_id int, pickup_datetime timestamp_ntz")
    zones = spark.createDataFrame([(1,), (1,), (2,), (3,)], "zone_id int")
    history = forecast.monthly_history(pickups, complaints, zones)
    got = {(r.zone_id, r.month): r for r in forecast.forecast_zone_complaints(history).collect()}
    assert len(got) == 36
    rows = {}
    for z in (1, 2, 3):
        for i in range(12, 96):
            year = [counts[z, t] for t in months[i - 12:i]]
            rows[z, months[i].date().replace(day=1)] = ([1, sum(c for c, _ in year), sum(p for _, p in year)], counts[z, months[i]][0])
    past = [v for (_, m), v in rows.items() if m.year < 2016]
    weights = np.linalg.lstsq(np.array([x for x, _ in past], float), np.array([y for _, y in past], float), rcond=None)[0]
    for key, r in got.items():
        x, y = rows[key]
        assert r.n_complaints == y and abs(r.baseline - x[1] / 12) < 1e-12
        assert abs(r.prediction - weights.dot(x)) < 1e-8
    errors = forecast.forecast_errors(forecast.forecast_zone_complaints(history)).first()
    assert abs(errors.mse_baseline - np.mean([(r.n_complaints - r.baseline) ** 2 for r in got.values()])) < 1e-9


def _penalised_errors(rows, penalty):
    """Errors of the demand model, solved directly on indicators of every level."""
    errors = []
    for fold in range(5):
        train, test = [r for r in rows if r[0].day % 5 != fold], [r for r in rows if r[0].day % 5 == fold]
        hours, zones = sorted({r[0].hour for r in train}), sorted({r[1] for r in train})
        row = lambda r: [float(r[0].hour == h) for h in hours] + [float(r[1] == z) for z in zones] + list(r[2:6])
        x, y = np.array([row(r) for r in train]), np.array([r[6] for r in train], float)
        center = x - x.mean(0)
        ridge = penalty / y.std() * np.diag(x.var(0))
        weights = np.linalg.pinv(center.T @ center / len(y) + ridge, hermitian=True) @ (center.T @ (y - y.mean()) / len(y))
        errors += [(r[6] - y.mean() - (np.array(row(r)) - x.mean(0)) @ weights) ** 2
                   for r in test if r[0].hour in hours and r[1] in zones]
    return errors


def test_penalty_is_chosen_by_cross_validation(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        hour = dt.datetime(2014, 1, 1 + int(rng.integers(0, 28)), int(rng.integers(0, 5)))
        means = [float(v) for v in rng.normal(10, 3, 4)]
        rows.append((hour, int(rng.integers(1, 7)), *means, int(5 + hour.hour + means[0] + rng.integers(0, 4))))
    rows.append((dt.datetime(2014, 1, 5, 1), 99, 1.0, 1.0, 1.0, 1.0, 3))  # a zone that no other fold has
    facts = spark.createDataFrame(rows, "hour timestamp_ntz, pickup_location_id int, total_amount_hour double, "
                                  "passenger_count_hour double, trip_distance_hour double, rain_hour double, n_pickups_hour bigint")
    got = models.tune_demand_penalty(facts).collect()
    assert [(r.reg_param, r.n_scored, r.chosen) for r in got] == [(0.0, 400, True), (100.0, 400, False)]
    for r in got:
        errors = _penalised_errors(rows, r.reg_param)
        assert len(errors) == 400 and abs(r.mse - np.mean(errors)) < 1e-6 * r.mse


def test_cross_validation_takes_any_estimator(spark):
    rows = spark.createDataFrame([(float(x), 2.0 * x + 1, x % 3) for x in range(12)], "x double, label double, fold int")
    line = LinearRegression()
    found = models.cross_validate(rows, Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), line]),
                                  [{line.regParam: 0.0}, {line.regParam: 5.0}])
    assert found[0][0] == 12 and found[0][1] < 1e-12 < found[1][1]
    assert models.cross_validate(rows.where("fold = 0"), line, [{}]) == [(0, None)]
