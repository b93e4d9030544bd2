"""Results are wall-clock: they must not change with the session time zone."""

from citylink.plans import queries as q


def test_results_ignore_session_time_zone(spark, small_dir):
    jobs = [q.hourly_trip_facts, q.complaints_per_year, q.attach_prior_weather, q.zone_hour_panel,
            q.daily_rainfall]
    before = {j.__name__: sorted(map(tuple, j(spark, small_dir).collect()), key=repr) for j in jobs}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {j.__name__: sorted(map(tuple, j(spark, small_dir).collect()), key=repr) for j in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for name in before:
        assert before[name] == after[name], name
