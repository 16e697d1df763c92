"""Physical plans: no Python in the hot path, top-k pre-aggregated, filters pushed to the scan."""

import pytest

from beanline.plans import facets
from beanline.plans.cleaning import clean_lines
from beanline.plans.star import Star
from tests.helpers import GOLDEN, export_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return Star(clean_lines(export_rows(spark, GOLDEN)))


def test_region_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "cleaned")
    clean_lines(export_rows(spark, GOLDEN)).write.parquet(path)
    points = facets.facet_points(spark.read.parquet(path), ["Huila"])
    text = plan_of(points)
    assert "PushedFilters: [In(origin_region" in text or "PushedFilters: [IsNotNull(origin_region), EqualTo(origin_region" in text
    assert "ReadSchema: struct<line_id:bigint,origin_region:string,sca_points:double,price_eur:double>" in text
