import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from beanline.plans.cleaning import clean_lines
from beanline.plans.history import CURRENT_COLUMNS, CurrentCatalogTable, listing_price_changes, offers_of
from tests.helpers import export_rows

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 2, 1)
T3 = dt.datetime(2025, 3, 1)


def exports(spark):
    # made-up offers: one changes price, one has NaN prices, one has a NULL title
    def line(i, title, price):
        return (i, title, "Alto", "Spain", "Kenya", "Nyeri", "washed", "1600", 85.0, price, None, "plum")

    first = export_rows(spark, [line(1, "A", 10.0), line(2, "B", float("nan")), line(3, None, 5.0)], "e1.csv", T1)
    second = export_rows(spark, [line(4, "A", 10.0), line(5, "B", float("nan")), line(6, None, 6.0)], "e2.csv", T2)
    third = export_rows(spark, [line(7, "A", 12.0), line(8, "B", 9.0), line(9, "A", 12.0)], "e3.csv", T3)
    return first, second, third


def snapshot(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*CURRENT_COLUMNS).collect())


def test_merge_file_by_file_equals_all_at_once_and_remerge_is_a_no_op(spark):
    files = exports(spark)
    table = CurrentCatalogTable(spark, tempfile.mkdtemp(prefix="current-test-"))
    for f in files:
        incremental = table.merge(f)
    again = table.merge(files[1])
    everything = files[0].unionByName(files[1]).unionByName(files[2])
    at_once = offers_of(clean_lines(everything))
    assert snapshot(incremental) == snapshot(at_once) == snapshot(again)
    a = incremental.filter(F.col("title") == "A").first()
    assert (a.line_id, a.n_lines, a.first_exported_at) == (9, 4, T1)


def test_price_changes(spark):
    everything = exports(spark)
    lines = clean_lines(everything[0].unionByName(everything[1]).unionByName(everything[2]))
    got = sorted(((r.line_id, r.title, r.old_price, r.new_price) for r in listing_price_changes(lines).collect()))
    assert [(i, t) for i, t, _, _ in got] == [(6, None), (7, "A"), (8, "B")]
    b = [g for g in got if g[1] == "B"][0]
    assert math.isnan(b[2]) and b[3] == 9.0


def test_a_file_may_be_merged_in_parts_and_a_failed_merge_again(spark):
    files = exports(spark)
    folder = tempfile.mkdtemp(prefix="current-test-")
    table = CurrentCatalogTable(spark, folder)
    table.merge(files[2].where("line_id = 7"))
    # a merge that stopped before its offers were complete
    files[2].select("line_id").write.parquet(f"{folder}/v000002-stopped/lines")
    merged = table.merge(files[2])
    assert snapshot(merged) == snapshot(offers_of(clean_lines(files[2])))


def test_a_merge_rewrites_only_the_parts_that_receive_lines(spark):
    rows = [(i, f"T{i}", "Alto", "Spain", "Kenya", "Nyeri", "washed", "1", 85.0, 10.0, None, "plum") for i in range(40)]
    table = CurrentCatalogTable(spark, tempfile.mkdtemp(prefix="current-test-"), parts=8)
    table.merge(export_rows(spark, rows, "e1.csv", T1))
    before = table.folders()
    later = export_rows(spark, [(100, *rows[3][1:])], "e2.csv", T2)
    assert table.merge(later).count() == 40
    after = table.folders()
    assert len(before) > 4 and sum(before[p] != after[p] for p in before) == 1
    # Lines merged before change nothing, not even the manifest.
    table.merge(later)
    assert table.folders() == after


def test_a_changed_line_under_an_old_id_is_merged(spark):
    line = (1, "A", "Alto", "Spain", "Kenya", "Nyeri", "washed", "1", 85.0, 10.0, None, "plum")
    table = CurrentCatalogTable(spark, tempfile.mkdtemp(prefix="current-test-"))
    table.merge(export_rows(spark, [line], "e1.csv", T1))
    merged = table.merge(export_rows(spark, [(*line[:9], 12.0, *line[10:])], "e1.csv", T1)).collect()
    assert [(r.line_id, r.price_eur) for r in merged] == [(1, 12.0)]
