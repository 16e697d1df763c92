"""The hand-checked golden catalog through every catalog job."""

import pytest
from beanline.plans.cleaning import clean_lines, rejected_lines
from beanline.plans.star import Star
from tests.helpers import GOLDEN, export_rows


@pytest.fixture(scope="module")
def star(spark):
    return Star(clean_lines(export_rows(spark, GOLDEN)))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning(spark, star):
    got = rows(star.cleaned, "line_id", "altitude", "sca_points_filled")
    assert got == [(1, 1900, 88.0), (2, 18002000, 82.0), (3, 1700, 85.0), (4, None, 82.0), (5, 1500, 84.0)]
    first = star.cleaned.filter("line_id = 1").first()
    assert (first.title, first.roaster_name, first.roaster_country, first.description) == (
        "Aricha", "Norte", "Spain", "Tea-like")
    rejected = rows(rejected_lines(export_rows(spark, GOLDEN)), "line_id", "missing_roaster_country",
                    "missing_origin_country", "missing_price")
    assert rejected == [(6, True, False, False), (7, False, True, False), (8, False, False, True)]


def test_dimensions(star):
    assert rows(star.roaster, "roaster_id", "roaster_name", "roaster_country") == [
        (1, "Alto", "Portugal"), (2, "Alto", "Spain"), (3, "Norte", "Spain")]
    assert rows(star.origin, "origin_id", "origin_country", "origin_region") == [
        (1, "Brazil", None), (2, "Colombia", "Huila"), (3, "Ethiopia", "Sidama"), (4, "Ethiopia", "Yirgacheffe")]
    assert rows(star.tasting_note, "note_id", "note") == [
        (1, "berry"), (2, "bright"), (3, "citrus"), (4, "cocoa"), (5, "floral"), (6, "nutty")]


def test_fact_and_bridge(star):
    assert rows(star.coffee, "coffee_id", "roaster_id", "origin_id") == [
        (1, 3, 4), (2, 3, 3), (3, 1, 2), (4, 1, 1), (5, 2, 2)]
    assert rows(star.coffee_tasting_note, "coffee_id", "note_id") == [
        (1, 2), (1, 3), (1, 5), (2, 1), (2, 3), (2, 5), (3, 3), (3, 4), (4, 4), (4, 6)]
    assert all(r.violations == 0 for r in star.violations().collect())


def ranked(df):
    return [(r.coffee_id, r.title, r.score, r.relevance) for r in df.orderBy("rank").collect()]
