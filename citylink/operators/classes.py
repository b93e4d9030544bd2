"""Quantile classes in which equal values always share a class.

For a group of ``n`` values and ``j = 1 .. g-1``, cut ``j`` is the smallest value ``v`` with at
least ``j*n/g`` values ``<= v``; repeated cuts merge, and a value's class is one plus the number of
distinct cuts strictly below it. Heavy ties therefore give fewer than ``g`` classes (unlike
``ntile``, which splits equal values). Everything is integer arithmetic over window counts within
each group, so the classes do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantile_classes(df: DataFrame, value: str, by: list[str], out: str, g: int = 5) -> DataFrame:
    """Add ``out``: the quantile class of ``value`` within each group of ``by``.

    Rows with a null ``value`` get a null class and are not counted in their group.
    """
    valued = df.where(F.col(value).isNotNull())
    # One row per distinct value and group, with c = number of values <= v.
    distinct = valued.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__k"))
    w_order = Window.partitionBy(*by).orderBy(value)
    w_all = Window.partitionBy(*by)
    distinct = (distinct
                .withColumn("__c", F.sum("__k").over(w_order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("__n", F.sum("__k").over(w_all)))
    prev = F.col("__c") - F.col("__k")
    j_hi = F.least(F.floor(F.col("__c") * g / F.col("__n")), F.lit(g - 1))
    j_lo = F.floor(prev * g / F.col("__n")) + 1
    is_cut = (j_lo <= j_hi).cast("int")
    classes = (distinct.withColumn("__cut", is_cut)
               .withColumn(out, (F.lit(1) + F.coalesce(
                   F.sum("__cut").over(w_order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).cast("int"))
               .select(*by, value, out))
    return df.join(classes, [*by, value], "left")
