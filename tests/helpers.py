"""Small builders for made-up test rows."""

from __future__ import annotations

import datetime as dt

from beanline.sources.tables import EXPORT_SCHEMA

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def export_rows(spark, rows, export_file="exports/test.csv", exported_at=T0):
    """Export lines from tuples of (line_id, title, roaster_name, roaster_country, origin_country,
    origin_region, process, altitude, sca_points, price_eur, description, tasting_notes)."""
    full = []
    for r in rows:
        (line_id, title, roaster, roaster_country, country, region, process, altitude, points, price,
         description, notes) = r
        full.append((line_id, export_file, exported_at, exported_at - dt.timedelta(hours=3), title, roaster,
                     roaster_country, country, region, process, altitude, points, price, description, notes))
    return spark.createDataFrame(full, EXPORT_SCHEMA)


# The hand-checked golden catalog: eight made-up export lines covering padding,
# altitude ranges, mixed note delimiters and case, empty notes, a NULL region,
# one roaster name in two countries and the three ways a line is dropped.
GOLDEN = [
    (1, " Aricha ", " Norte ", "Spain ", "Ethiopia", "Yirgacheffe", "washed", "1,900 masl", 88.0, 20.0, " Tea-like ", "citrus floral bright"),
    (2, "Bensa", "Norte", "Spain", "Ethiopia", "Sidama", "natural", "1800-2000", None, 16.0, None, "Citrus, berry/floral"),
    (3, "Pitalito", "Alto", "Portugal", "Colombia", "Huila", "washed", "1700m", 85.0, 14.0, "Round", "cocoa citrus"),
    (4, "Blend", "Alto", "Portugal", "Brazil", None, "natural", None, 82.0, 10.0, "Daily", "cocoa;nutty"),
    (5, "Mystery", "Alto", "Spain", "Colombia", "Huila", "honey", "1500", 84.0, 12.0, "No notes", ""),
    (6, "Drop A", "Alto", None, "Kenya", "Nyeri", "washed", "1600", 86.0, 15.0, None, "plum"),
    (7, "Drop B", "Alto", "Spain", None, "Nyeri", "washed", "1600", 86.0, 15.0, None, "plum"),
    (8, "Drop C", "Alto", "Spain", "Kenya", "Nyeri", "washed", "1600", 86.0, None, None, "plum"),
]
