"""A manifest that proves a dataset unchanged: hash trees over its rows.

Every row is a leaf, the SHA-256 digest of its values.  The leaves of one group
(a language, say) stand in order, and every ``fanout`` consecutive nodes are hashed
into one above them, until one is left: the group's ``subroot``.  The subroots, in
the order of their groups, are hashed in the same way into one ``root``.  Whoever
holds the root can check a single row with the row's siblings alone.

One level is one grouping.  Conditional aggregates spread the children of a node
over ``fanout`` columns, one for each slot.  Joining the columns gives the node's
digest, and leaving out a child's own column gives that child's siblings.  Going down
again, a parent's siblings above it serve all of its children, so that each level
joins an eighth of the rows of the one below.

Groups of any size are numbered and hashed in many tasks.  A null counts as a value of
its own and as a group of its own, which comes first.  Rows that repeat an order value
stand by their digests; equal rows are leaves of their own.  An empty table has no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ordering import number_within_groups
from cinerank.session import materialize

RESULTS = ["subroot", "root", "siblings"]


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def recomputed_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and its ``siblings``."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """One digest of all ``siblings``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, digest, row) with their ``pos`` from 0 and the ``size`` of their tree."""
    numbered = number_within_groups(nodes, "tree", [F.col("place"), F.col("digest")], size="size", pos_type="long")
    return numbered.select("tree", F.col("pos") - 1, "size", "digest", "row").toDF("tree", "pos", "size", "digest", "row")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """``leaves``, then the nodes of each level above them with their children in
    the columns c0, c1, ...  A tree ends at the level where it has one node."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    names = [f"c{slot}" for slot in range(fanout)]
    while most > 1:
        child = F.struct("digest", "row") if len(levels) == 1 else F.struct("digest")
        spread = levels[-1].where("size > 1").groupBy("tree", F.expr(f"pos div {fanout}").alias("pos")).agg(
            F.expr(f"(max(size) + {fanout - 1}) div {fanout}").alias("size"),
            *[F.max(F.when(F.col("pos") % fanout == slot, child)).alias(name) for slot, name in enumerate(names)])
        digest = F.sha2(F.concat_ws("", *[F.col(name)["digest"] for name in names]), 256)
        levels.append(materialize(spread.withColumn("digest", digest), "tree-level"))
        most = -(-most // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, height, digest) of the last node of each tree."""
    tops = [level.where("size = 1").select("tree", F.lit(height).alias("height"), "digest") for height, level in enumerate(levels)]
    every = tops[0]
    for top in tops[1:]:
        every = every.unionByName(top)
    return every


def _leaves_with_siblings(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(row, subroot, siblings) of every leaf.  ``tops`` (tree, height, subroot,
    siblings) has what lies above the last node of each tree."""
    last = lambda height: tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("pos"), "subroot", "siblings")
    digests = [F.col(f"c{slot}")["digest"] for slot in range(fanout)]
    nodes = last(len(levels) - 1)
    for height in range(len(levels) - 1, 0, -1):
        children = [
            F.struct((F.col("pos") * fanout + slot).alias("pos"), F.col(f"c{slot}").alias("child"), F.concat(
                F.array(F.struct(F.concat_ws("", *digests[:slot]).alias("before"), F.concat_ws("", *digests[slot + 1:]).alias("after"))),
                F.col("siblings")).alias("siblings"))
            for slot in range(fanout)]
        below = levels[height].join(nodes, ["tree", "pos"]).select("tree", "subroot", F.inline(F.array(*children))).where("child is not null")
        if height > 1:
            nodes = below.select("tree", "pos", "subroot", "siblings").unionByName(last(height - 1))
        else:
            leaves = below.select("child.row", "subroot", "siblings")
    alone = levels[0].where("size = 1").join(last(0), ["tree", "pos"]).select("row", "subroot", "siblings")
    return leaves.unionByName(alone) if len(levels) > 1 else alone


def with_proofs(rows: DataFrame, *, digest: str = "leaf", group: str = "lang", order: str = "doc_id", fanout: int = 8) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and their
    ``siblings``: for each level from the leaf up, the digests ``before`` and ``after``.

    ``digest`` names the column with each row's digest.  Carry few other columns: they
    move with the leaves.  Columns called like a result are replaced by it.
    """
    kept = [c for c in rows.columns if c not in RESULTS]
    # A null group comes before all others, and no group has a null key.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")), "leaves")
    levels = _levels(_numbered(leaves), fanout)

    groups = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "height", F.col("digest").alias("subroot")).alias("row"))
    above = _levels(_numbered(groups), fanout)
    root = _tops(above).withColumnRenamed("digest", "subroot").withColumn("siblings", F.expr("cast(array() as array<struct<before: string, after: string>>)"))
    tops = _leaves_with_siblings(above, root, fanout).select("row.*", F.col("subroot").alias("root"), "siblings")
    tops = materialize(tops, "subroots")
    found = tops.select("root").first()
    proven = _leaves_with_siblings(levels, tops.drop("root"), fanout)
    return proven.select("row.*", "subroot", F.lit(found and found[0]).cast("string").alias("root"), "siblings")
