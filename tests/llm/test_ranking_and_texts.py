from pyspark.sql import functions as F

from touchline.llm.ranking import kth_largest


def test_kth_largest_equals_a_sort(spark):
    rows = spark.range(5000).select((F.pmod(F.xxhash64("id"), F.lit(977)) / 7).alias("v"))
    ordered = sorted((r.v for r in rows.collect()), reverse=True)
    for k in (1, 2, 17, 2500, 4999, 5000):
        assert kth_largest(rows, "v", k) == ordered[k - 1]
    assert kth_largest(rows, "v", 9000) == ordered[-1]
    assert kth_largest(spark.range(3).select(F.lit(4).alias("v")), "v", 2) == 4
