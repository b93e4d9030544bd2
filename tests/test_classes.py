from citylink.operators.classes import quantile_classes


def test_ties_share_a_class(spark):
    values = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    df = spark.createDataFrame([(i, "g", v) for i, v in enumerate(values)] + [(99, "g", None)],
                               "id int, grp string, v long")
    got = dict(quantile_classes(df, "v", ["grp"], "cls").select("id", "cls").collect())
    assert [got[i] for i in range(10)] == [1, 1, 1, 1, 2, 2, 3, 3, 4, 4]
    assert got[99] is None


def test_classes_ignore_row_order_and_groups(spark):
    rows = [(i, "a", i % 3) for i in range(30)] + [(100 + i, "b", 5) for i in range(4)]
    df = spark.createDataFrame(rows, "id int, grp string, v long").repartition(7)
    got = dict(quantile_classes(df, "v", ["grp"], "cls").select("id", "cls").collect())
    assert {got[100 + i] for i in range(4)} == {1}
    assert {got[i] for i in range(30) if i % 3 == 0} == {1}
