"""Loading arriving exports into the star tables without renumbering what is there.

Every id is given once, in order of first arrival: lines by ``exported_at`` and ``line_id`` within a
batch, new roasters, origins and notes by the line that brings them. The tables themselves are the
dictionary from keys to ids. Each micro-batch looks its keys up among those of earlier batches,
numbers the new ones from where the last batch ended, and writes its rows as its own partition of
each table. So links stay valid for ever, a batch that runs again replaces exactly its own rows, and
where the arriving lines are cut into batches makes no difference.

Lines that were loaded or set aside before are skipped by key. A line that lacks a field is set
aside with the reason and holds nothing up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beanline.functions.tags import distinct_tokens
from beanline.operators.normalize import attach_key
from beanline.operators.numbering import materialize, with_gapless_id
from beanline.plans.cleaning import REQUIRED_COLUMNS, clean_lines
from beanline.plans.star import COFFEE_COLUMNS, ORIGIN_KEYS, ROASTER_KEYS
from beanline.streaming.batches import BATCH_COLUMN, check_resumable, path_exists, read_batches, unseen_rows, write_batch
from beanline.streaming.cleaning import export_stream

# What the star schema needs beyond what cleaning requires.
NAMED_COLUMNS = ("title", "roaster_name")
SCHEMAS = {
    "roaster": "roaster_id bigint, roaster_name string, roaster_country string",
    "origin": "origin_id bigint, origin_country string, origin_region string",
    "tasting_note": "note_id bigint, note string",
    "coffee": "coffee_id bigint, title string, roaster_id bigint, origin_id bigint, process string, altitude bigint, "
    "sca_points double, price_eur double, description string",
    "coffee_tasting_note": "coffee_id bigint, note_id bigint",
    # Which export line each coffee came from, and the lines that became none.
    "coffee_line": "coffee_id bigint, line_id bigint",
    "line_set_aside": "line_id bigint, export_file string, reason string",
    # The highest ids after each batch.
    "last_ids": "coffee bigint, roaster bigint, origin bigint, tasting_note bigint",
}
_ARRIVAL = ("exported_at", "line_id")


def loaded_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` as loaded so far."""
    return read_batches(spark, f"{tables_dir.rstrip('/')}/{name}", SCHEMAS[name])


def _missing() -> Column:
    """Names of the fields that a line lacks, comma-joined; empty if it can be loaded."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), c) for c in (*REQUIRED_COLUMNS, *NAMED_COLUMNS)])


class _Load:
    """One micro-batch on its way into the tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, batch_id: int):
        self.spark, self.dir, self.batch_id = spark, tables_dir.rstrip("/"), batch_id
        before = self._earlier("last_ids").where(F.col(BATCH_COLUMN) == batch_id - 1).first() if batch_id else None
        self.last = {name: before[name] if before else 0 for name in ("coffee", "roaster", "origin", "tasting_note")}

    def _earlier(self, name: str) -> DataFrame:
        """Rows of earlier batches; those of an earlier attempt at this batch do not count."""
        schema = f"{SCHEMAS[name]}, {BATCH_COLUMN} bigint"
        path = f"{self.dir}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col(BATCH_COLUMN) < self.batch_id)

    def write(self, name: str, rows: DataFrame) -> None:
        write_batch(rows, f"{self.dir}/{name}", self.batch_id)

    def numbered(self, rows: DataFrame, order: Sequence[str], name: str, id_col: str) -> DataFrame:
        """``rows`` with ids that go on from the last one of table ``name``."""
        found = with_gapless_id(rows, order, id_col)
        return found.withColumn(id_col, F.col(id_col) + F.lit(self.last[name]))

    def add_keys(self, arrived: DataFrame, keys: Sequence[str], name: str, id_col: str) -> DataFrame:
        """Number the keys that no earlier batch had, and return all keys of the table with their ids.

        ``arrived`` has one row for each occurrence of a key, with its place of arrival in ``first``.
        """
        known = self._earlier(name).select(id_col, *keys)
        firsts = arrived.groupBy(*keys).agg(F.min("first").alias("first"))
        same = [F.col(f"a.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys]
        new = firsts.alias("a").join(known.alias("k"), same, "left_anti")
        numbered = materialize(self.numbered(new, ["first"], name, id_col).select(id_col, *keys), f"new-{name}")
        self.write(name, numbered)
        self.last[name] += numbered.count()
        return known.unionByName(numbered)

    def run(self, lines: DataFrame) -> None:
        lines = materialize(lines.withColumn("reason", _missing()), "arrived-lines")
        self.write("line_set_aside", lines.where("reason <> ''").select("line_id", "export_file", "reason"))
        accepted = clean_lines(lines.where("reason = ''"))
        coffees = self.numbered(accepted, _ARRIVAL, "coffee", "coffee_id")
        coffees = materialize(coffees.withColumn("notes", distinct_tokens(F.col("tasting_notes"))), "arrived-coffees")
        arrived = coffees.withColumn("first", F.col("coffee_id"))
        roasters = self.add_keys(arrived, ROASTER_KEYS, "roaster", "roaster_id")
        origins = self.add_keys(arrived, ORIGIN_KEYS, "origin", "origin_id")
        notes = coffees.select("coffee_id", F.posexplode("notes").alias("place", "note"))
        vocabulary = self.add_keys(notes.withColumn("first", F.struct("coffee_id", "place")), ["note"], "tasting_note", "note_id")
        linked = attach_key(attach_key(coffees, roasters, ROASTER_KEYS, "roaster_id"), origins, ORIGIN_KEYS, "origin_id")
        self.write("coffee", linked.select(*COFFEE_COLUMNS))
        self.write("coffee_line", coffees.select("coffee_id", "line_id"))
        self.write("coffee_tasting_note", notes.join(vocabulary, "note").select("coffee_id", "note_id"))
        self.last["coffee"] += coffees.count()
        self.write("last_ids", self.spark.createDataFrame([self.last], SCHEMAS["last_ids"]))


def start_loading(
    spark: SparkSession, landing_dir: str, tables_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the stream that loads landing export files into the star tables below ``tables_dir``."""
    check_resumable(spark, f"{tables_dir.rstrip('/')}/last_ids", checkpoint_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_rows(batch, "line_id", "exported_at", f"{checkpoint_dir}-lines", batch_id)
        _Load(spark, tables_dir, batch_id).run(fresh)

    return (
        export_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded line with its ids: ``coffee_id, line_id, roaster_id, origin_id, note_ids`` (ascending)."""
    table = lambda name: loaded_table(spark, tables_dir, name)
    notes = table("coffee_tasting_note").groupBy("coffee_id").agg(F.sort_array(F.collect_list("note_id")).alias("note_ids"))
    coffees = table("coffee").select("coffee_id", "roaster_id", "origin_id").join(table("coffee_line"), "coffee_id")
    none = F.array().cast("array<bigint>")
    return coffees.join(notes, "coffee_id", "left").select(
        "coffee_id", "line_id", "roaster_id", "origin_id", F.coalesce("note_ids", none).alias("note_ids")
    )


# Reference SQL (DuckDB): the loaded lines, from all export lines at once.
def _loaded_lines_sql() -> str:
    from beanline.functions.tags import tokens_sql
    from beanline.plans.cleaning import CLEANED_CATALOG_SQL

    def first_ids(id_col: str, keys: str, source: str, place: str) -> str:
        return f"SELECT row_number() OVER (ORDER BY min({place})) AS {id_col}, {keys} FROM {source} GROUP BY {keys}"

    return f"""WITH line AS (
  SELECT row_number() OVER (ORDER BY exported_at, line_id) AS coffee_id, *, {tokens_sql('tasting_notes')} AS words
  FROM ({CLEANED_CATALOG_SQL}) WHERE title IS NOT NULL AND roaster_name IS NOT NULL
),
word AS (SELECT coffee_id, unnest(words) AS note, generate_subscripts(words, 1) AS place FROM line),
roaster AS ({first_ids('roaster_id', 'roaster_name, roaster_country', 'line', 'coffee_id')}),
origin AS ({first_ids('origin_id', 'origin_country, origin_region', 'line', 'coffee_id')}),
tasting_note AS ({first_ids('note_id', 'note', 'word', 'struct_pack(c := coffee_id, p := place)')}),
linked AS (SELECT coffee_id, list_sort(list(DISTINCT note_id)) AS note_ids FROM word JOIN tasting_note USING (note) GROUP BY coffee_id)
SELECT l.coffee_id, l.line_id, r.roaster_id, o.origin_id, coalesce(n.note_ids, []) AS note_ids
FROM line l
JOIN roaster r USING (roaster_name, roaster_country)
JOIN origin o ON l.origin_country = o.origin_country AND l.origin_region IS NOT DISTINCT FROM o.origin_region
LEFT JOIN linked n USING (coffee_id)"""


LOADED_LINES_SQL = _loaded_lines_sql()
