import datetime as dt

from citylink.plans import models


def facts(spark, rows):
    return spark.createDataFrame(
        [(h.year, h.month, h, z, "JFK", "Cash", 10.0 + h.day, 1.0 + h.day % 3, 2.0 + h.hour % 5, 0.1 * (h.day % 4), n) for h, z, n in rows],
        "year int, month int, hour timestamp_ntz, pickup_location_id int, station string, payment_type string, total_amount_hour double, "
        "passenger_count_hour double, trip_distance_hour double, rain_hour double, n_pickups_hour long")


def test_chosen_model_predicts_known_zones_only(spark, tmp_path):
    hours = [dt.datetime(2016, 1, d, h) for d in range(1, 21) for h in (5, 9)]
    past = facts(spark, [(h, z, 10 * z + h.hour) for h in hours for z in (1, 2)])
    chosen = [r.chosen for r in models.tune_demand_penalty(past, path=str(tmp_path / "model")).collect()]
    assert sum(chosen) == 1
    new = facts(spark, [(dt.datetime(2017, 1, 3, h), z, 1) for h, z in [(5, 1), (9, 2), (5, 3), (7, 1)]])
    found = {(r.pickup_location_id, r.hour.hour): (r.prediction and round(r.prediction, 6), r.baseline)
             for r in models.predict_demand(new, past, str(tmp_path / "model")).collect()}
    assert found == {(1, 5): (15.0, 15.0), (2, 9): (29.0, 29.0), (3, 5): (None, None), (1, 7): (None, None)}
