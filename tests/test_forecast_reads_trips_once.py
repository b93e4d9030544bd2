from citylink.plans import queries


def test_past_and_coming_hours_come_from_one_pass_over_the_trips(spark, small_dir, monkeypatch):
    passes = []
    facts = queries.wt.hourly_trip_facts
    monkeypatch.setattr(queries.wt, "hourly_trip_facts", lambda *a, **k: passes.append(1) or facts(*a, **k))
    found = queries.forecast_hourly_demand(spark, small_dir)
    assert len(passes) == 1 and found.count() > 0
