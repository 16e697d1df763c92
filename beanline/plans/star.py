"""Normalization of the cleaned catalog into a star schema.

``coffee`` (fact) points to ``roaster`` and ``origin`` (dimensions);
``coffee_tasting_note`` bridges ``coffee`` to the ``tasting_note`` vocabulary.
The cleaned lines are numbered once (by ``line_id``) and both the fact and the
bridge derive from that numbered table, so their ids always agree.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.tags import distinct_tokens
from beanline.operators.constraints import FOREIGN_KEY, NOT_NULL, PRIMARY_KEY, UNIQUE, Rule, check_constraints
from beanline.operators.normalize import attach_key, build_bridge, build_dimension, build_vocabulary
from beanline.operators.numbering import with_gapless_id
from beanline.plans.cleaning import cleaned_catalog

NOTES = "__notes"

ROASTER_KEYS = ("roaster_name", "roaster_country")
ORIGIN_KEYS = ("origin_country", "origin_region")
COFFEE_COLUMNS = [
    "coffee_id", "title", "roaster_id", "origin_id", "process", "altitude",
    "sca_points", "price_eur", "description",
]
# Parents come before children, in the order tables are published.
STAR_TABLES = ("roaster", "origin", "tasting_note", "coffee", "coffee_tasting_note")

# The star schema's 17 key and null rules.
STAR_RULES = (
    Rule("roaster", PRIMARY_KEY, ("roaster_id",)),
    Rule("origin", PRIMARY_KEY, ("origin_id",)),
    Rule("tasting_note", PRIMARY_KEY, ("note_id",)),
    Rule("coffee", PRIMARY_KEY, ("coffee_id",)),
    Rule("coffee_tasting_note", PRIMARY_KEY, ("coffee_id", "note_id")),
    Rule("roaster", NOT_NULL, ("roaster_name",)),
    Rule("tasting_note", NOT_NULL, ("note",)),
    Rule("coffee", NOT_NULL, ("title",)),
    Rule("coffee", NOT_NULL, ("roaster_id",)),
    Rule("coffee", NOT_NULL, ("origin_id",)),
    Rule("coffee_tasting_note", NOT_NULL, ("coffee_id",)),
    Rule("coffee_tasting_note", NOT_NULL, ("note_id",)),
    Rule("tasting_note", UNIQUE, ("note",)),
    Rule("coffee", FOREIGN_KEY, ("roaster_id",), "roaster", ("roaster_id",)),
    Rule("coffee", FOREIGN_KEY, ("origin_id",), "origin", ("origin_id",)),
    Rule("coffee_tasting_note", FOREIGN_KEY, ("coffee_id",), "coffee", ("coffee_id",)),
    Rule("coffee_tasting_note", FOREIGN_KEY, ("note_id",), "tasting_note", ("note_id",)),
)


class Star:
    """The five star tables built lazily from cleaned catalog lines.

    Each table is built on first use; the numbered lines are materialized once
    and shared by the fact, the vocabulary and the bridge.
    """

    def __init__(self, cleaned: DataFrame):
        self.cleaned = cleaned

    @cached_property
    def numbered(self) -> DataFrame:
        """Cleaned lines with ``coffee_id`` (1..n by ``line_id``) and their distinct note tokens."""
        notes = {NOTES: distinct_tokens(F.col("tasting_notes"))}
        return with_gapless_id(self.cleaned, [F.col("line_id").asc()], "coffee_id", derived=notes, unique=True)

    @cached_property
    def roaster(self) -> DataFrame:
        return build_dimension(self.cleaned, ROASTER_KEYS, "roaster_id")

    @cached_property
    def origin(self) -> DataFrame:
        return build_dimension(self.cleaned, ORIGIN_KEYS, "origin_id")

    @cached_property
    def tasting_note(self) -> DataFrame:
        return build_vocabulary(self.numbered, F.col(NOTES), "note_id", "note")

    @cached_property
    def coffee(self) -> DataFrame:
        with_roaster = attach_key(self.numbered, self.roaster, ROASTER_KEYS, "roaster_id")
        with_origin = attach_key(with_roaster, self.origin, ORIGIN_KEYS, "origin_id")
        return with_origin.select(*COFFEE_COLUMNS)

    @cached_property
    def coffee_tasting_note(self) -> DataFrame:
        return build_bridge(self.numbered, "coffee_id", F.col(NOTES), self.tasting_note, "note", "note_id")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def violations(self) -> DataFrame:
        return check_constraints(self.tables(), STAR_RULES)


class BuiltStar(Star):
    """A star whose five tables already exist: published folders or named tables."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        super().__init__(cleaned=None)
        missing = set(STAR_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing star tables: {sorted(missing)}")
        for name in STAR_TABLES:
            self.__dict__[name] = tables[name]


def star_from_catalog(spark: SparkSession, prefix: str = "") -> BuiltStar:
    """The star read by name from the session catalog (tables or views named ``<prefix><table>``)."""
    return BuiltStar({name: spark.table(f"{prefix}{name}") for name in STAR_TABLES})


def star_from_dir(spark: SparkSession, data_dir: str) -> Star:
    return Star(cleaned_catalog(spark, data_dir))


def build_roaster_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from_dir(spark, data_dir).roaster


def build_origin_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from_dir(spark, data_dir).origin


def build_note_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary only needs the tokens, so it is built without numbering the lines."""
    cleaned = cleaned_catalog(spark, data_dir)
    return build_vocabulary(cleaned, distinct_tokens(F.col("tasting_notes")), "note_id", "note")


def build_coffee_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from_dir(spark, data_dir).coffee


def build_coffee_note_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge needs the notes alone, so no other column is numbered and stored."""
    return Star(cleaned_catalog(spark, data_dir).select("line_id", "tasting_notes")).coffee_tasting_note


def star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the 17 rules over the star built from ``data_dir``."""
    return star_from_dir(spark, data_dir).violations()


# Reference SQL (DuckDB): the five star tables as common table expressions over coffee_export.
def _star_ctes() -> str:
    from beanline.functions.tags import tokens_sql
    from beanline.plans.cleaning import CLEANED_CATALOG_SQL

    return f"""
cleaned AS ({CLEANED_CATALOG_SQL}),
numbered AS (
  SELECT row_number() OVER (ORDER BY line_id) AS coffee_id, *,
         list_distinct({tokens_sql('tasting_notes')}) AS notes
  FROM cleaned
),
roaster AS (
  SELECT row_number() OVER (ORDER BY roaster_name ASC NULLS LAST, roaster_country ASC NULLS LAST) AS roaster_id,
         roaster_name, roaster_country
  FROM (SELECT DISTINCT roaster_name, roaster_country FROM cleaned)
),
origin AS (
  SELECT row_number() OVER (ORDER BY origin_country ASC NULLS LAST, origin_region ASC NULLS LAST) AS origin_id,
         origin_country, origin_region
  FROM (SELECT DISTINCT origin_country, origin_region FROM cleaned)
),
tasting_note AS (
  SELECT row_number() OVER (ORDER BY note) AS note_id, note
  FROM (SELECT DISTINCT unnest(notes) AS note FROM numbered)
),
coffee AS (
  SELECT n.coffee_id, n.title, r.roaster_id, o.origin_id, n.process, n.altitude,
         n.sca_points, n.price_eur, n.description
  FROM numbered n
  JOIN roaster r ON n.roaster_name IS NOT DISTINCT FROM r.roaster_name
                AND n.roaster_country IS NOT DISTINCT FROM r.roaster_country
  JOIN origin o ON n.origin_country IS NOT DISTINCT FROM o.origin_country
               AND n.origin_region IS NOT DISTINCT FROM o.origin_region
),
coffee_tasting_note AS (
  SELECT DISTINCT n.coffee_id, t.note_id
  FROM (SELECT coffee_id, unnest(notes) AS note FROM numbered) n JOIN tasting_note t USING (note)
)"""


STAR_CTES = _star_ctes()

ROASTER_DIMENSION_SQL = f"WITH {STAR_CTES} SELECT * FROM roaster"
ORIGIN_DIMENSION_SQL = f"WITH {STAR_CTES} SELECT * FROM origin"
NOTE_VOCABULARY_SQL = f"WITH {STAR_CTES} SELECT * FROM tasting_note"
COFFEE_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM coffee"
COFFEE_NOTE_BRIDGE_SQL = f"WITH {STAR_CTES} SELECT * FROM coffee_tasting_note"


def _rule_sql(rule: Rule) -> str:
    cols = list(rule.columns)
    head = f"SELECT '{rule.table}' AS table_name, '{rule.kind}' AS rule, '{','.join(cols)}' AS columns"
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    if rule.kind == NOT_NULL:
        return f"{head}, CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS violations FROM {rule.table}"
    if rule.kind in (PRIMARY_KEY, UNIQUE):
        bad = f"({any_null}) OR n > 1" if rule.kind == PRIMARY_KEY else f"NOT ({any_null}) AND n > 1"
        return (
            f"{head}, CAST(coalesce(sum(n) FILTER (WHERE {bad}), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {rule.table} GROUP BY ALL)"
        )
    on = " AND ".join(f"c.{c} = p.{pc}" for c, pc in zip(cols, rule.parent_columns, strict=True))
    return (
        f"{head}, CAST(count(*) AS BIGINT) AS violations FROM {rule.table} c "
        f"WHERE NOT ({' OR '.join(f'c.{c} IS NULL' for c in cols)}) "
        f"AND NOT EXISTS (SELECT 1 FROM {rule.parent} p WHERE {on})"
    )


STAR_VIOLATIONS_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(_rule_sql(r) for r in STAR_RULES)
