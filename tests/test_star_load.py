"""Incremental loading: ids stay whatever the batches, deliveries and restarts. All lines are made up."""

import tempfile

import duckdb
import pytest

from beanline.streaming.star_load import LOADED_LINES_SQL, loaded_lines, loaded_table, start_loading
from tests.helpers import GOLDEN, export_rows
from tests.test_streaming import T, land


def lines_of(spark):
    more = [(9, None, "Norte", "Spain", "Kenya", "Nyeri", "washed", "1", 80.0, 9.0, None, "fig"),
            (10, "Tea", None, None, "Kenya", "Nyeri", "washed", "1", 80.0, 9.0, None, "fig"),
            (11, "Late", "Norte", "Spain", "Kenya", None, "washed", "1", float("nan"), 9.0, None, "PLUM, fig plum")]
    whole = None
    for i, when in enumerate(T[:3]):
        rows = [(g[0] + 20 * i, *g[1:]) for g in [*GOLDEN, *more][i:]]
        part = export_rows(spark, rows, f"exports/e{i}.csv", when)
        whole = part if whole is None else whole.unionByName(part)
    return whole


def load(spark, lines, cuts):
    """Load the lines in pieces that end at ``cuts``, with a restart after the first and a repeated delivery."""
    work = tempfile.mkdtemp(prefix="star-load-")
    start = lambda: start_loading(spark, f"{work}/landing", f"{work}/tables", f"{work}/checkpoint")
    query = start()
    for i, (a, b) in enumerate([*zip([0, *cuts], [*cuts, 1000]), (0, 15)]):
        land(lines.where(f"line_id > {a} and line_id <= {b}"), f"{work}/landing", f"part-{i}.parquet")
        query.processAllAvailable()
        if i == 0:
            query.stop()
            query = start()
    query.stop()
    return f"{work}/tables"


@pytest.mark.parametrize("cuts", [(), (3, 24, 31)])
def test_ids_do_not_depend_on_the_batches(spark, cuts):
    lines = lines_of(spark)
    tables = load(spark, lines, cuts)
    coffee_export = lines.toPandas()  # read by the query below under this name
    want = duckdb.connect().execute(LOADED_LINES_SQL).fetchall()
    got = loaded_lines(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted((*w[:4], w[4]) for w in want) and len(coffee_export) > len(want)
    aside = {r.line_id: r.reason for r in loaded_table(spark, tables, "line_set_aside").collect()}
    assert aside[6] == "roaster_country" and aside[9] == "title" and aside[10] == "roaster_country,roaster_name"
    assert len(aside) + len(want) == lines.count()
    names = [r.roaster_name for r in loaded_table(spark, tables, "roaster").orderBy("roaster_id").collect()]
    assert names == ["Norte", "Alto", "Alto"]
