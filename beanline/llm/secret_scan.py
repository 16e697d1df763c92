r"""Secret scanning through a ledger of text versions.

A text is addressed by the SHA-256 of its content. The ledger records which (content, rule version)
pairs have been scanned and what was found, so a scan reads each distinct text once, however many
documents, paths or revisions carry it, and a later scan reads only content or rules it has not
seen. Findings are joined back to every document with that content.

Rules are Java regular expressions. Spark returns the matches of a pattern but not where they
begin, so positions are summed from the lengths of the matches and of the gaps between them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.llm.expressions import with_value
from beanline.operators.numbering import materialize
from beanline.session import scratch_path
from beanline.sources.tables import table_path

# Kind: (pattern, group that must be long enough, its least length). Groups are checked after
# matching, so a match that is too short still uses up its text.
RULES: Mapping[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        2, 6,
    ),
    # Runs of at least this length start where the longest run starts, so the length can be part
    # of the pattern and short runs, which are common in prose, cost nothing.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RULE_VERSION = "1"
MASK = "[secret]"
# Spans count code points, end exclusive. ``first_byte`` and ``end_byte`` are the same places in bytes;
# ``free_byte`` is where the spans before this one have ended.
_FINDINGS = (
    "array<struct<start:bigint,kind_rank:int,kind:string,end:bigint,first_byte:bigint,end_byte:bigint,free_byte:bigint>>"
)


def content_address(text: Column) -> Column:
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def _matches(text: str, rank: int, kind: str, rule: tuple[str, int, int]) -> Column:
    """All matches of one rule in text order, each with the lengths of itself and of the gap before it."""
    pattern, group, least = rule
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    found = F.transform(
        F.arrays_zip(matches.alias("m"), gaps.alias("g"), checked.alias("c")),
        lambda x, i: F.struct(
            F.lit(rank).alias("kind_rank"),
            F.lit(kind).alias("kind"),
            i.alias("place"),
            F.length(x["m"]).alias("length"),
            (F.length(x["g"]) + F.length(x["m"])).alias("step"),
            F.octet_length(x["m"]).alias("n_bytes"),
            (F.octet_length(x["g"]) + F.octet_length(x["m"])).alias("byte_step"),
            (F.length(x["c"]) >= least).alias("kept"),
        ),
    )
    return F.when(F.col(text).rlike(pattern), found).otherwise(F.array())


def find_secrets(texts: DataFrame, rules: Mapping[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """``blob`` and ``secrets`` for every different text of ``texts`` (``blob`` and ``text``).

    ``secrets`` holds all spans, ordered by start and then by the order of the rules. Positions are
    running sums over the matches of a text, so the work grows with their number and not its square.
    """
    matches = F.concat(*[_matches("text", i, kind, rule) for i, (kind, rule) in enumerate(rules.items())])
    # All windows and the grouping below need the rows of a text together, so they are dealt out once.
    # A repeated text is told by its matches, which are far smaller.
    rows = texts.select("blob", F.inline_outer(matches)).dropDuplicates(["blob", "kind_rank", "place"]).repartition("blob")
    so_far = Window.partitionBy("blob", "kind_rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"end": F.sum("step").over(so_far), "end_byte": F.sum("byte_step").over(so_far)})
    rows = rows.where("kept is null or kept or place = 0").select(
        "blob", "kind_rank", "kind", "end", "end_byte",
        (F.col("end") - F.col("length")).alias("start"),
        (F.col("end_byte") - F.col("n_bytes")).alias("first_byte"),
        "kept",
    )
    before = Window.partitionBy("blob").orderBy("start", "kind_rank").rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.max(F.when(F.col("kept"), F.col("end_byte"))).over(before), F.lit(0)).cast("bigint")
    fields = ["start", "kind_rank", "kind", "end", "first_byte", "end_byte", "free_byte"]
    span = F.when(F.col("kept"), F.struct(*fields))
    found = rows.withColumn("free_byte", free).groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    return found.select("blob", F.col("secrets").cast(_FINDINGS).alias("secrets"))


def scan_documents(
    docs: DataFrame,
    ledger: str,
    rules: Mapping[str, tuple[str, int, int]] = RULES,
    rule_version: str = RULE_VERSION,
) -> DataFrame:
    """``doc_id``, ``blob`` (content address) and ``secrets`` (spans) of every document.

    ``ledger`` is a folder on shared storage; it may be new. Content already scanned with
    ``rule_version`` is looked up there, and what is new is appended. Null texts count as empty.
    Rows that repeat an id or a text are all returned. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    blobs = docs.select("doc_id", content_address(F.col("text")).alias("blob"))
    blobs = materialize(blobs, "blobs")
    known = _read_ledger(spark, ledger).where(F.col("rule_version") == rule_version)
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(known.select("blob"), "blob", "left_anti")
    # The addresses are the small side and are hashed; texts stream past them without sorting.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", content_address(F.col("text"))).alias("t")
    first = unseen.hint("shuffle_hash").alias("u")
    at_first = F.col("t.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.col("t.blob") == F.col("u.blob"))
    fresh = find_secrets(texts.join(first, at_first, "left_semi"), rules)
    fresh.select("blob", F.lit(rule_version).alias("rule_version"), "secrets").write.mode("append").parquet(ledger)
    found = _read_ledger(spark, ledger).where((F.col("rule_version") == rule_version) & (F.size("secrets") > 0))
    found = found.groupBy("blob").agg(F.max("secrets").alias("secrets"))
    none = F.array().cast(_FINDINGS)
    return blobs.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("secrets", none).alias("secrets"))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    schema = f"blob string, rule_version string, secrets {_FINDINGS}"
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with every span replaced by a mask; overlapping spans share one."""
    def join(raw: Column) -> Column:
        between = lambda start, end: F.substring(raw, (start + 1).cast("int"), (end - start).cast("int")).cast("string")
        masked = lambda s: F.concat(between(s["free_byte"], s["first_byte"]), F.lit(MASK))
        pieces = F.transform(secrets, lambda s: F.when(s["first_byte"] >= s["free_byte"], masked(s)).otherwise(""))
        last = F.element_at(secrets, -1)
        rest = between(F.greatest(last["end_byte"], last["free_byte"]), F.octet_length(raw))
        return F.concat(F.array_join(pieces, ""), rest)

    return F.when(F.size(secrets) > 0, with_value(text.cast("binary"), join)).otherwise(text)


def mask_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """All documents, with the secrets in their texts masked; other columns stay."""
    found = scan_documents(docs, ledger).where(F.size("secrets") > 0)
    found = found.dropDuplicates(["doc_id", "blob"]).hint("shuffle_hash").alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (content_address(F.col("d.text")) == F.col("f.blob"))
    joined = docs.alias("d").join(found, same, "left")
    masked = F.when(F.col("f.blob").isNull(), F.col("d.text")).otherwise(mask_secrets(F.col("d.text"), F.col("f.secrets")))
    return joined.select(*[masked.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document, from a fresh ledger."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = scan_documents(docs, scratch_path(spark, "secret-ledger"))
    listed = F.array_join(
        F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )
