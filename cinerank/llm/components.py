"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that
    links lead to.

    Union-find on tables: every round points each id at the smallest id among
    its neighbours and their parents' (hooking), then at its parent's parent
    (path halving), so long chains shrink by half each time.  Each round is
    written, which keeps plans short and survives lost executors.  Links without
    both ends, and links of an id to itself, add nothing."""
    links = links.where("a <> b").select("a", "b")
    links = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    parents = materialize(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
                          .withColumn("component", F.least("id", "component")), "parents")
    while True:
        # The smallest parent among neighbours, offered to the id and to its own parent.
        offers = (links.join(parents.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                  .agg(F.min("component").alias("offer")))
        offers = offers.join(parents, "id").select("id", "component", F.least("offer", "component").alias("offer"))
        hooks = (offers.select("id", "offer").unionByName(offers.select(F.col("component").alias("id"), "offer"))
                 .groupBy("id").agg(F.min("offer").alias("component")))
        hooks = materialize(hooks, "hooks")
        upper = hooks.select(F.col("id").alias("component"), F.col("component").alias("_upper"))
        after = hooks.join(upper, "component").select("id", F.col("_upper").alias("component"))
        after = materialize(after, "parents")
        moved = after.join(parents.withColumnRenamed("component", "_before"), "id").where("component <> _before")
        if moved.isEmpty():
            return after
        parents = after
