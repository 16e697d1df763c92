"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.operators.numbering import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b`` (bigint, not null). Each round points every node at
    the smallest node its neighbours know, and then at what that node itself points at, so a chain
    shortens by more than half. Messages are reduced to a minimum per node before they are
    shuffled, so a node with very many links is no hot key. Each round is written to the shared
    folder, and only the number of changed nodes comes back.
    """
    both = links.where("a <> b").select("a", "b")
    both = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components"
    )
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        # A node tells its current root of a smaller one as well, which joins whole trees at once.
        near = heard.groupBy("node").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        roots = stepped.groupBy(F.col("component").alias("root")).agg(F.min("near").alias("root_near"))
        hooked = stepped.join(roots, stepped["component"] == roots["root"])
        moved = hooked.select("node", F.col("component").alias("before"), F.least("near", "root_near").alias("component"))
        moved = materialize(moved, "components")
        if moved.where("before <> component").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")
