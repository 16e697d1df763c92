import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beanline.operators.numbering import with_gapless_id


def test_ids_follow_order_under_any_partitioning(spark):
    rng = random.Random(7)
    keys = [(rng.choice(["b", "a", None, "c", "É"]), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(keys, "k string, v int, u int")
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("u").asc()]
    expected = sorted(keys, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    for parts in (1, 3, 17):
        got = with_gapless_id(df.repartition(parts), order, "id").orderBy("id").collect()
        assert [r.id for r in got] == list(range(1, 501))
        assert [(r.k, r.v, r.u) for r in got] == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert with_gapless_id(df, ["k"], "id").count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60))
def test_ids_are_one_to_n(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    got = with_gapless_id(df, ["v", "i"], "id").collect()
    assert sorted(r.id for r in got) == list(range(1, len(values) + 1))
    by_id = [r.v for r in sorted(got, key=lambda r: r.id)]
    assert by_id == sorted(values)
