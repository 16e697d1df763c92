"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns ``replicas`` points of a hash ring, and a key belongs to the first point
clockwise of its own position. A shard takes its own keys in ring order until it is full; the keys
beyond that continue clockwise to the next shard with room. The capacities add up to the number of
rows, so shard sizes differ by one row at most, and only overflowing keys leave their own shard.

Only counts per ring point are ever put in one place (``shards * replicas`` rows). Rows are
numbered in ring order by a range shuffle, so neither a hot shard nor a hot stretch of the ring
meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.operators.numbering import materialize, with_gapless_id
from beanline.sources.tables import table_path

SHARDS = 40
REPLICAS = 128
# The ring is looked up in 2^13 equal cells: the top 13 bits of a signed 64-bit position.
_CELL_BITS = 13
_CELLS = 1 << _CELL_BITS


def _cell(position: Column) -> Column:
    return F.shiftright(position, 64 - _CELL_BITS) + F.lit(_CELLS // 2)


def ring_points(spark: SparkSession, shards: int, replicas: int) -> DataFrame:
    """The ring's points in clockwise order: arc (0, 1, ...), position and owning shard."""
    # A shard's points depend on the shard alone, so they stay where they are when others are added.
    node = spark.range(shards * replicas)
    points = node.select(
        F.floor(F.col("id") / replicas).cast("int").alias("shard"), F.xxhash64(F.lit("ring point"), "id").alias("position")
    )
    order = Window.orderBy("position", "shard")
    return points.withColumn("arc", F.row_number().over(order) - 1)


def _cells(points: DataFrame) -> DataFrame:
    """Per cell of the ring: the points inside it and how many points lie before it."""
    spark = points.sparkSession
    inside = points.groupBy(_cell(F.col("position")).alias("cell")).agg(F.collect_list("position").alias("inside"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return (
        spark.range(_CELLS)
        .withColumnRenamed("id", "cell")
        .join(inside, "cell", "left")
        .withColumn("inside", F.coalesce("inside", F.array().cast("array<bigint>")))
        .withColumn("before", F.coalesce(F.sum(F.size("inside")).over(before), F.lit(0)))
    )


# One walk around the ring twice: overflow joins the queue at its own arc, and each arc's shard
# takes from the front of the queue while it has room. `taken` counts the rows placed so far.
_WALK = """
aggregate(
  concat(arcs, transform(arcs, a -> named_struct('shard', a.shard, 'over', 0L))),
  named_struct('queue', 0L, 'taken', 0L, 'rooms', rooms,
               'moves', cast(array() as array<struct<first:bigint,last:bigint,shard:int,slot:bigint>>)),
  (s, a) -> if(least(s.queue + a.over, s.rooms[a.shard].room) = 0,
    named_struct('queue', s.queue + a.over, 'taken', s.taken, 'rooms', s.rooms, 'moves', s.moves),
    named_struct(
      'queue', s.queue + a.over - least(s.queue + a.over, s.rooms[a.shard].room),
      'taken', s.taken + least(s.queue + a.over, s.rooms[a.shard].room),
      'rooms', transform(s.rooms, (r, i) -> named_struct(
          'room', if(i = a.shard, r.room - least(s.queue + a.over, r.room), r.room), 'capacity', r.capacity)),
      'moves', concat(s.moves, array(named_struct(
          'first', s.taken, 'last', s.taken + least(s.queue + a.over, s.rooms[a.shard].room) - 1,
          'shard', a.shard, 'slot', s.rooms[a.shard].capacity - s.rooms[a.shard].room))))),
  s -> s.moves)
"""


def _placement(points: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Per arc: its first row number, how many rows stay, and where the others go.

    Everything here has one row per ring point or per shard.
    """
    ring = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy())
    arcs = (
        points.join(counts, "arc", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
        .withColumn("first_row", F.coalesce(F.sum("n").over(ring), F.lit(0)))
        .withColumn("slot", F.coalesce(F.sum("n").over(own), F.lit(0)))
        .withColumn("capacity", F.floor(total / shards) + (F.col("shard") < total % shards).cast("bigint"))
        .withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("capacity") - F.col("slot"))).cast("bigint"))
        .withColumn("over", F.col("n") - F.col("stay"))
        .withColumn("first_over", F.coalesce(F.sum("over").over(ring), F.lit(0)))
    )
    rooms = arcs.groupBy("shard").agg(
        (F.first("capacity") - F.sum("stay")).alias("room"), F.first("capacity").alias("capacity")
    )
    rooms = rooms.agg(F.sort_array(F.collect_list(F.struct("shard", "room", "capacity"))).alias("r")).select(
        F.expr("transform(r, x -> named_struct('room', x.room, 'capacity', x.capacity))").alias("rooms"),
        F.lit(1).alias("one"),
    )
    walk = arcs.agg(F.sort_array(F.collect_list(F.struct("arc", "shard", "over", "first_row", "slot", "stay", "first_over"))).alias("all"))
    walk = walk.withColumn("one", F.lit(1)).join(rooms, "one")
    walk = walk.withColumn("arcs", F.expr("transform(all, a -> named_struct('shard', a.shard, 'over', a.over))"))
    moved = walk.withColumn("moves", F.expr(_WALK)).select("moves", F.explode("all").alias("a")).select("a.*", "moves")
    return moved.withColumn(
        "moves", F.expr("filter(moves, m -> over > 0 and m.last >= first_over and m.first < first_over + over)")
    )


def shard_rows(rows: DataFrame, key: str, shards: int = SHARDS, replicas: int = REPLICAS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Pass narrow rows: they are written once to the shared folder. Shard sizes differ by one row at
    most. Ring positions come from ``key``; rows with equal or null keys share a position and are
    told apart by their other columns, and fully equal rows get different slots in any order. An
    empty table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    points = materialize(ring_points(spark, shards, replicas), "ring")
    row = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    placed = rows.select(row, F.xxhash64(F.lit("key"), F.col(key)).alias("position"))
    placed = placed.withColumn("cell", _cell(F.col("position"))).join(F.broadcast(_cells(points)), "cell")
    arc = F.expr("before + size(filter(inside, p -> p < position))") % (shards * replicas)
    # Keys beyond the last point wrap around to the first one.
    placed = placed.select("row", "position", arc.cast("int").alias("arc"))
    placed = materialize(placed, "ring-keys")
    counts = placed.groupBy("arc").agg(F.count(F.lit(1)).alias("n"))
    numbered = with_gapless_id(placed, ["arc", "position", "row"], "number")
    plan = _placement(points, counts, shards).withColumnRenamed("shard", "own_shard")
    at = F.col("number") - 1 - F.col("first_row")
    out = numbered.join(F.broadcast(plan), "arc").withColumn("at", at)
    out = out.withColumn("queued", F.col("first_over") + F.col("at") - F.col("stay"))
    move = F.expr("if(at < stay, null, filter(moves, m -> queued between m.first and m.last)[0])")
    out = out.withColumn("move", move)
    return out.select(
        "row.*",
        F.coalesce("move.shard", "own_shard").alias("shard"),
        F.coalesce(F.col("move.slot") + F.col("queued") - F.col("move.first"), F.col("slot") + F.col("at")).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size in bytes and the checksum of its text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
