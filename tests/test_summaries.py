"""Summaries against answers worked out by hand or by brute force in Python."""

import bisect
import math
import os

from pyspark.sql import functions as F

from beanline.functions.tags import tokens
from beanline.plans.checks import rejoin_check
from beanline.plans.cleaning import clean_lines, cleaned_catalog
from beanline.plans.star import BuiltStar, Star
from beanline.plans.summaries import (
    approx_distinct_notes_by_origin,
    approx_price_quantiles_by_region,
    note_popularity,
    origin_summary,
    price_points_fit,
    roaster_summary,
)
from tests.helpers import GOLDEN, export_rows


def test_distinct_notes_within_ten_percent(spark, data_root):
    cleaned = cleaned_catalog(spark, os.path.join(data_root, "sf0.01"))
    exact = {}
    lines = {}
    for r in cleaned.select("origin_country", tokens(F.col("tasting_notes")).alias("t")).collect():
        exact.setdefault(r.origin_country, set()).update(r.t)
        lines[r.origin_country] = lines.get(r.origin_country, 0) + 1
    got = {r.origin_country: r for r in approx_distinct_notes_by_origin(cleaned).collect()}
    assert set(got) == set(exact)
    for country, notes in exact.items():
        assert got[country].n_lines == lines[country]
        assert abs(got[country].n_notes_approx - len(notes)) <= 0.1 * len(notes)


def test_price_quartile_ranks(spark, data_root):
    cleaned = cleaned_catalog(spark, os.path.join(data_root, "sf0.01"))
    prices = {}
    for r in cleaned.select("origin_region", "price_eur").collect():
        if not math.isnan(r.price_eur):
            prices.setdefault(r.origin_region, []).append(r.price_eur)
    for r in approx_price_quantiles_by_region(cleaned).collect():
        values = sorted(prices[r.origin_region])
        n = len(values)
        assert r.n_prices == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert v in values
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_equal_scores_have_no_trend_line(spark):
    rows = [
        (i, "A", "Alto", "Spain", "Kenya", "Nyeri", "washed", "1600", 80.2, 10.0 + i, None, "plum") for i in range(20)
    ]
    fit = price_points_fit(clean_lines(export_rows(spark, rows)).repartition(7)).first()
    assert (fit.n_points, fit.slope, fit.intercept) == (20, None, None)


def test_trend_line_by_hand(spark):
    points = [(1, 80.0, 10.0), (2, 82.0, 14.0), (3, 84.0, 18.0)]
    rows = [(i, "A", "Alto", "Spain", "Kenya", "Nyeri", "washed", "1", x, y, None, "plum") for i, x, y in points]
    fit = price_points_fit(clean_lines(export_rows(spark, rows))).first()
    assert abs(fit.slope - 2) < 1e-9 and abs(fit.intercept + 150) < 1e-6


def test_summaries_by_hand(spark):
    star = Star(clean_lines(export_rows(spark, GOLDEN)))
    notes = {r.note: r.n_coffees for r in note_popularity(star).collect()}
    assert notes == {"citrus": 3, "floral": 2, "bright": 1, "berry": 1, "cocoa": 2, "nutty": 1}
    roasters = {(r.roaster_name, r.roaster_country): r.n_coffees for r in roaster_summary(star).collect()}
    assert roasters == {("Norte", "Spain"): 2, ("Alto", "Portugal"): 2, ("Alto", "Spain"): 1}
    origins = {(r.origin_country, r.origin_region): r.n_coffees for r in origin_summary(star).collect()}
    assert origins[("Colombia", "Huila")] == 2 and origins[("Brazil", None)] == 1


def test_rejoin_check_sees_a_repeated_and_a_changed_coffee(spark):
    star = Star(clean_lines(export_rows(spark, GOLDEN)))
    tables = star.tables()
    damaged = dict(tables, coffee=tables["coffee"].unionByName(tables["coffee"].where("coffee_id = 1")))
    built = BuiltStar(damaged)
    built.cleaned = star.cleaned
    assert tuple(rejoin_check(built).first()) == (5, 4, 1)
