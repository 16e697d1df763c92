import datetime as dt
import math
import os
import tempfile

from beanline.sources.export_csv import read_export_csv, write_export_csv
from beanline.sources.tables import EXPORT_SCHEMA


def test_csv_round_trip_keeps_every_value(spark):
    t = dt.datetime(2025, 3, 1, 8, 30, 15, 123456)
    # made-up export lines with quoting hazards
    rows = [
        (1, "f.csv", t, None, ' "Quoted", title ', "A, B & C", "\tSpain", "Kenya", None, "washed", "1,850 m",
         float("nan"), 12.5, 'line one\nline "two"\r\nthree', ""),
        (2, "f.csv", t, t, "", None, "Spain", "Kenya", "Nyeri", None, "", None, 0.0, "  padded  ", "a;b,,c"),
    ]
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    work = tempfile.mkdtemp(prefix="csv-test-")
    write_export_csv(df, f"{work}/csv")
    raw = "".join(open(os.path.join(f"{work}/csv", f)).read() for f in os.listdir(f"{work}/csv") if f.endswith(".csv"))
    assert '""Quoted""' in raw
    back = sorted(read_export_csv(spark, f"{work}/csv").collect(), key=lambda r: r.line_id)
    for got, want in zip(back, rows, strict=True):
        for g, w in zip(got, want, strict=True):
            if isinstance(w, float) and math.isnan(w):
                assert math.isnan(g)
            else:
                assert g == w
