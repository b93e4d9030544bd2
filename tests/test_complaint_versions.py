from collections import defaultdict

from pyspark.sql import functions as F

from citylink.plans import queries as q
from citylink.plans.complaint_versions import latest_versions, merge_extract
from citylink.plans.complaints import clean_complaints
from citylink.plans.study import Study


def test_merge_against_plain_python(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        s = Study(spark, f"{data_root}/{folder}")
        rows = clean_complaints(s.complaint_lines, s.grid, keep=("source_file", "line")).where("complaint_id is not null").collect()
        extracts = {True: defaultdict(list), False: defaultdict(list)}
        for r in rows:
            extracts["/current/" in r.source_file][r.complaint_id].append((str(r.reported_date or ""), r.line, r.complaint_id, r.zone_id, r.start_datetime))
        new, old = extracts[True], extracts[False]
        expected = set()
        for key in new.keys() | old.keys():
            top = max(new[key] if key in new else old[key], key=lambda v: v[:2])
            known = top[1] in {v[1] for v in old.get(key, [])}
            expected.add((key, "kept" if known else "updated" if key in old else "added", top[3], top[4]))
        found = q.merge_complaint_extracts(spark, f"{data_root}/{folder}")
        assert {(r.complaint_id, r.action, r.zone_id, r.start_datetime) for r in found.collect()} == expected
        assert found.count() == len(expected)


def test_corrections_replace_and_repeats_change_nothing(spark, small_dir):
    s = Study(spark, small_dir)
    sample = s.complaint_lines.where("line like '%,FELONY,%' and source_file like '%historic%'").orderBy("line").limit(20)
    table = latest_versions(sample, s.grid)
    corrected = sample.withColumn("line", F.expr("replace(line, ',FELONY,', ',VIOLATION,')"))
    once = merge_extract(table, latest_versions(corrected, s.grid))
    assert {(r.action, r.latest.offense_level) for r in once.collect()} == {("updated", "VIOLATION")}
    again = merge_extract(once.drop("action"), latest_versions(corrected, s.grid))
    assert {r.action for r in again.collect()} == {"kept"}
    key = lambda df: sorted(df.select("complaint_id", "line").collect())
    assert key(again) == key(once)


def test_quoted_fields_keep_every_character(spark, small_dir):
    """The odd characters are put into real lines for the test."""
    s = Study(spark, small_dir)
    fields = ["1", "01/02/2014", "10:00:00", "01/02/2014", "10:00:00", "01/02/2014", "101", '"A\u0085b,\r""c"""', *["x"] * 13, "40.7", "-73.9"]
    row = clean_complaints(spark.createDataFrame([("f", ",".join(fields))], "source_file string, line string"), s.grid).first()
    assert row.offense_description == 'A\u0085b,\r"c"'
