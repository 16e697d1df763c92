"""Scores from history, median prices, roaster spellings and published pages. All lines are made up."""

import datetime as dt
import math
import tempfile
import uuid

from pyspark.sql import functions as F

from beanline.operators.carrying import with_last_known
from beanline.plans.cleaning import clean_lines
from beanline.plans.prices import exact_median, median_price_by_month
from beanline.plans.roasters import merge_roasters, merged_coffee
from beanline.plans.scores import fill_scores
from beanline.plans.star import Star
from tests.helpers import export_rows


def test_a_hot_offer_carries_its_score_over_partitions(spark):
    # One offer holds nearly all lines, and most of them lack a score.
    hot = spark.range(4000).selectExpr("'hot' k", "id t", "if(id % 1300 = 7, id, null) v")
    rest = spark.createDataFrame([("a", 1, 5), ("a", 2, None), (None, 3, None), (None, 4, 8), (None, 5, None), ("z", 0, None)], "k string, t long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_last_known(hot.unionByName(rest), ["k"], ["t"], F.col("v"), "known")
        assert found.where("k = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
        got = {(r.k, r.t): r.known for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 4006
    assert all(got["hot", t] == (None if t < 7 else (t - 7) // 1300 * 1300 + 7) for t in range(4000))
    assert [got[k] for k in [("a", 1), ("a", 2), (None, 3), (None, 4), (None, 5), ("z", 0)]] == [5, 5, None, 8, 8, None]


def offers(spark, rows):
    """Cleaned lines of (line id, title, day, points, price)."""
    lines = None
    for i, title, day, points, price in rows:
        row = export_rows(spark, [(i, title, "Alto", "Spain", "Kenya", "Nyeri", "", "", points, price, None, "")], "e", dt.datetime(2025, 1, 1) + dt.timedelta(day))
        lines = row if lines is None else lines.unionByName(row)
    return clean_lines(lines)


def test_missing_scores_come_from_the_nearest_earlier_score(spark):
    nan = math.nan
    rows = [(1, "A", 0, None, 1.0), (2, "A", 1, 0.0, 1.0), (3, "A", 2, None, 1.0), (4, "A", 3, nan, 1.0), (5, "A", 4, None, 1.0),
            (6, "A", 5, 90.0, 1.0), (7, None, 0, 85.0, 1.0), (8, None, 9, None, 1.0)]
    got = {r.line_id: (str(r.sca_points_filled), r.score_line_id) for r in fill_scores(offers(spark, rows)).collect()}
    assert got == {1: ("82.0", None), 2: ("0.0", 2), 3: ("0.0", 2), 4: ("nan", 4), 5: ("0.0", 2), 6: ("90.0", 6), 7: ("85.0", 7), 8: ("85.0", 7)}


def test_medians_of_even_and_odd_groups(spark):
    rows = [("a", 4.0), ("a", 1.0), ("a", 2.0), ("a", 9.0), ("b", 5.0), (None, 1.0), (None, 1.0), (None, 7.0)]
    found = exact_median(spark.createDataFrame(rows, "k string, v double").where("k is not null"), ["k"], "v", "n", "m")
    assert sorted(map(tuple, found.collect())) == [("a", 4, 3.0), ("b", 1, 5.0)]
    # The latest line of an offer counts, once a month; an offer priced NaN does not.
    lines = offers(spark, [(1, "A", 0, None, 5.0), (2, "A", 3, None, 7.0), (3, "B", 1, None, 10.0), (4, "B", 40, None, 11.0), (5, "C", 2, None, math.nan)])
    got = sorted((str(r.export_month), r.n_offers, r.median_price_eur) for r in median_price_by_month(lines).collect())
    assert got == [("2025-01-01", 2, 8.5), ("2025-02-01", 1, 11.0)]


def test_spellings_of_a_roaster_are_joined(spark):
    names = [("Alto Norte", "Spain"), ("ALTO  norte", "spain "), ("alto norte", "Spain"), ("alto norte", "Spain"), ("Alto Norte", "Peru"),
             ("Álto Norte", "Spain"), (None, "Spain"), (None, "SPAIN")]
    rows = [(i, f"T{i}", name, country, "Kenya", "Nyeri", "", "", 80.0, 1.0, None, "fig") for i, (name, country) in enumerate(names)]
    star = Star(clean_lines(export_rows(spark, rows)))
    folder = tempfile.mkdtemp(prefix="roasters-")
    mapping = {r.roaster_id: r for r in merge_roasters(star, folder).collect()}
    titles = {r.title: r.roaster_id for r in merged_coffee(spark, folder).collect()}
    assert len(titles) == len(names) and sum(r.n_coffees for r in mapping.values()) == len(names)
    assert titles["T0"] == titles["T1"] == titles["T2"] == titles["T3"] and titles["T6"] == titles["T7"]
    assert len({titles[t] for t in ("T0", "T4", "T5", "T6")}) == 4
    # The spelling with two coffees leads, and a main roaster is its own.
    assert mapping[titles["T0"]].n_coffees == 2
    assert all(mapping[r.main_roaster_id].main_roaster_id == r.main_roaster_id for r in mapping.values())
