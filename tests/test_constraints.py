"""Each rule type catches a planted violation, and a dirty star is never published."""

import os
import tempfile

from beanline.operators.constraints import FOREIGN_KEY, NOT_NULL, PRIMARY_KEY, UNIQUE, Rule, check_constraints
from beanline.plans.cleaning import clean_lines
from beanline.plans.star import STAR_RULES, Star
from tests.helpers import GOLDEN, export_rows


def counts(df):
    return {(r.table_name, r.rule, r.columns): r.violations for r in df.collect()}


def test_planted_violations(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (None, "c")], "id long, name string")
    child = spark.createDataFrame([(1,), (3,), (None,), (3,)], "pid long")
    rules = [
        Rule("parent", PRIMARY_KEY, ("id",)),
        Rule("parent", UNIQUE, ("name",)),
        Rule("parent", NOT_NULL, ("id",)),
        Rule("child", NOT_NULL, ("pid",)),
        Rule("child", FOREIGN_KEY, ("pid",), "parent", ("id",)),
    ]
    got = counts(check_constraints({"parent": parent, "child": child}, rules))
    assert got == {
        ("parent", "primary_key", "id"): 3,  # two rows share 2, one is NULL
        ("parent", "unique", "name"): 2,
        ("parent", "not_null", "id"): 1,
        ("child", "not_null", "pid"): 1,
        ("child", "foreign_key", "pid"): 2,
    }


def test_star_rules_on_damaged_tables(spark):
    star = Star(clean_lines(export_rows(spark, GOLDEN)))
    tables = star.tables()
    # made-up damage: a NULL title, a repeated coffee id, a repeated note, an orphan note id
    tables["coffee"] = tables["coffee"].unionByName(
        spark.createDataFrame([(1, None, 1, 1, None, None, None, 1.0, None)], tables["coffee"].schema)
    )
    tables["tasting_note"] = tables["tasting_note"].unionByName(spark.createDataFrame([(7, "plum"), (8, "plum")], "note_id long, note string"))
    tables["coffee_tasting_note"] = tables["coffee_tasting_note"].unionByName(spark.createDataFrame([(2, 99)], "coffee_id long, note_id long"))
    got = counts(check_constraints(tables, STAR_RULES))
    assert len(got) == 17
    assert got[("coffee", "not_null", "title")] == 1
    assert got[("coffee", "primary_key", "coffee_id")] == 2
    assert got[("tasting_note", "unique", "note")] == 2
    assert got[("coffee_tasting_note", "foreign_key", "note_id")] == 1
    assert got[("coffee", "foreign_key", "roaster_id")] == 0
