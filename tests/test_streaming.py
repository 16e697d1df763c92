"""Streams resume after a stop and ignore repeated deliveries."""

import datetime as dt
import os
import tempfile

from beanline.plans.cleaning import clean_lines
from beanline.streaming.cleaning import cleaned_table, start_cleaning
from beanline.streaming.facets import current_counts, start_facet_counts
from tests.helpers import GOLDEN, export_rows

T = [dt.datetime(2025, m, 1) for m in range(1, 5)]


def land(df, landing, name):
    """Write ``df`` as one Parquet file and move it into ``landing`` in one rename."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    part = [f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(f"{staging}/out/{part}", f"{landing}/{name}")


def export_files(spark):
    files = []
    for i, when in enumerate(T):
        rows = [(g[0] + 10 * i, *g[1:]) for g in GOLDEN]
        files.append(export_rows(spark, rows, f"exports/e{i}.csv", when))
    return files


def run_with_restart(spark, start, files, work):
    query = start()
    for i, f in enumerate(files):
        land(f, f"{work}/landing", f"e{i}.parquet")
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = start()
    land(files[0], f"{work}/landing", "e0-again.parquet")
    query.processAllAvailable()
    query.stop()


def test_cleaning_stream_is_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = export_files(spark)
    run_with_restart(
        spark, lambda: start_cleaning(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt"), files, work
    )
    everything = files[0].unionByName(files[1]).unionByName(files[2]).unionByName(files[3])
    got = sorted(tuple(r) for r in cleaned_table(spark, f"{work}/out").collect())
    want = sorted(tuple(r) for r in clean_lines(everything).collect())
    assert got == want and len(got) == 20


def test_facet_counts_stream(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = export_files(spark)
    run_with_restart(
        spark, lambda: start_facet_counts(spark, f"{work}/landing", f"{work}/counts", f"{work}/ckpt"), files, work
    )
    got = {r.origin_region: r.n_lines for r in current_counts(spark, f"{work}/counts").collect()}
    assert got == {"Yirgacheffe": 4, "Sidama": 4, "Huila": 8, None: 4}


def test_refuses_output_without_its_checkpoint(spark):
    import pytest

    work = tempfile.mkdtemp(prefix="stream-test-")
    files = export_files(spark)
    run_with_restart(spark, lambda: start_cleaning(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt"), files[:2], work)
    with pytest.raises(ValueError):
        start_cleaning(spark, f"{work}/landing", f"{work}/out", f"{work}/other-ckpt")


def test_parts_and_copies_of_a_file_count_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    file = export_files(spark)[0]
    query = start_facet_counts(spark, f"{work}/landing", f"{work}/counts", f"{work}/ckpt", files_per_batch=2)
    # two copies of the first part may land in one batch; the second part comes later, then all of it
    land(file.where("line_id <= 3"), f"{work}/landing", "part-1.parquet")
    land(file.where("line_id <= 3"), f"{work}/landing", "part-1-copy.parquet")
    query.processAllAvailable()
    land(file.where("line_id > 3"), f"{work}/landing", "part-2.parquet")
    land(file, f"{work}/landing", "whole.parquet")
    query.processAllAvailable()
    query.stop()
    got = {r.origin_region: r.n_lines for r in current_counts(spark, f"{work}/counts").collect()}
    assert got == {"Yirgacheffe": 1, "Sidama": 1, "Huila": 2, None: 1}


def test_streams_go_on_after_a_batch_without_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    file = export_files(spark)[0]
    clean = start_cleaning(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt")
    facets = start_facet_counts(spark, f"{work}/landing", f"{work}/counts", f"{work}/facet-ckpt")
    land(file.where("price_eur is null"), f"{work}/landing", "nothing-valid.parquet")
    clean.processAllAvailable()
    facets.processAllAvailable()
    assert cleaned_table(spark, f"{work}/out").count() == 0
    land(file, f"{work}/landing", "all.parquet")
    for query in (clean, facets):
        query.processAllAvailable()
        query.stop()
    assert cleaned_table(spark, f"{work}/out").count() == 5
    assert sum(r.n_lines for r in current_counts(spark, f"{work}/counts").collect()) == 5


def test_facet_counts_read_only_the_columns_they_need(spark, capsys):
    work = tempfile.mkdtemp(prefix="stream-test-")
    query = start_facet_counts(spark, f"{work}/landing", f"{work}/counts", f"{work}/ckpt")
    land(export_files(spark)[0], f"{work}/landing", "all.parquet")
    query.processAllAvailable()
    query.explain()
    query.stop()
    plan = capsys.readouterr().out
    assert "origin_region" in plan and "description" not in plan and "title" not in plan
