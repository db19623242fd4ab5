"""A hash tree over a corpus: one root for all documents, and a proof for each.

Every document is a leaf. The leaves of one language, in order of their ids, form
a binary tree, and the roots of the languages form another above them. A digest
of two consecutive nodes is their parent; a last node without a partner is hashed
alone. With the root at hand, a document and its proof show that nobody has changed it.

Trees grow in windows of 1,024 nodes. In each window a level takes its siblings
from a fixed number of rows before or after, and the first row below every
parent holds the parent's digest. The tops of all windows are the nodes of the
next, much smaller table, so that no tree has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import stored
from shopmarts.llm.places import light, numbered

# Levels that one window holds.
HEIGHT = 10
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column | str) -> Column:
    """The digest of a row: each value as text after its length in bytes, and ``-`` for NULL."""

    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(written, values))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: digest(level["before"], own, level["after"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``siblings`` of every row below the top of its window, and that ``top``."""
    window = Window.partitionBy("tree", "chunk").orderBy("place")
    nodes = nodes.withColumn("chunk", F.shiftright("place", HEIGHT)).withColumn("own_0", F.col("digest"))
    for level in range(HEIGHT):
        step, own = 1 << level, f"own_{level}"
        starts, goes_on = F.col("place") % step == 0, F.col("members") > step
        second = F.col("place") % (2 * step) == step
        after = F.coalesce(F.lead(own, step).over(window), F.lit(""))
        sibling = F.struct(
            F.when(second, F.lag(own, step).over(window)).otherwise("").alias("before"),
            F.when(second, "").otherwise(after).alias("after"),
        )
        parent = F.when(goes_on, digest(F.col(own), after)).otherwise(F.col(own))
        nodes = nodes.withColumns(
            {f"sibling_{level}": F.when(starts & goes_on, sibling), f"own_{level + 1}": F.when(starts & ~second, parent)}
        )
    # What the first row below a node holds goes for all rows below it.
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = [F.last(f"sibling_{level}", ignorenulls=True).over(so_far) for level in range(HEIGHT)]
    top = F.last(f"own_{HEIGHT}", ignorenulls=True).over(so_far)
    return nodes.withColumns({"siblings": F.array_compact(F.array(*held)), "top": top})


def _proven(nodes: DataFrame, above_trees: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and ``proof``.

    ``nodes`` has ``tree``, ``place``, ``members``, ``digest`` and any others;
    ``above_trees`` adds the three columns to a table with one node per tree.
    """
    if nodes.where("members > 1").isEmpty():
        return above_trees(nodes)
    grown = _grown(nodes)
    tops = grown.where(F.col("place") % (1 << HEIGHT) == 0).select(
        "tree",
        F.col("chunk").alias("place"),
        F.shiftright(F.col("members") + ((1 << HEIGHT) - 1), HEIGHT).alias("members"),
        F.col("top").alias("digest"),
    )
    above = stored(_proven(stored(tops, "nodes"), above_trees), "proofs")
    above = above.select("tree", F.col("place").alias("chunk"), "subroot", "root", F.col("proof").alias("higher"))
    found = grown.join(above, ["tree", "chunk"])
    return found.select(*nodes.columns, "subroot", "root", F.concat("siblings", "higher").alias("proof"))


def _alone(nodes: DataFrame) -> DataFrame:
    none = F.array().cast(PROOF)
    return nodes.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "proof": none})


def _joined_trees(nodes: DataFrame) -> DataFrame:
    """The tree over the roots of all trees, in order of their names."""
    roots = numbered(nodes.select("tree", "digest"), [], ["tree"], "subroots")
    roots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "place", "members", "digest")
    found = _proven(roots, _alone).select(F.col("name").alias("tree"), "root", "proof")
    return nodes.withColumn("subroot", F.col("digest")).join(light(stored(found, "roots")), "tree")


def build_manifest(
    docs: DataFrame, leaf: Column, tree: str = "lang", order: str = "doc_id", keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """The columns of ``keep``, and ``leaf``, ``subroot``, ``root`` and ``proof``, for every row of ``docs``.

    ``leaf`` is the digest of a row, such as ``row_digest("doc_id", "text")``. Rows
    with a NULL ``tree`` form a tree of their own, the first. Rows of equal ``order``
    (NULL is the lowest) follow their digests, and repeated rows are leaves of their own. Other columns
    of ``docs`` are not looked at. An empty table gives no rows. The proof has one entry per
    level: the digests hashed before and after the own one, empty where there is none.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = F.struct(*keep)
    leaves = docs.select(name.alias("tree"), F.col(order).alias("order"), leaf.alias("digest"), kept.alias("row"))
    nodes = numbered(stored(leaves, "leaves"), ["tree"], ["order", "digest"], "ordered-leaves").drop("order")
    return _proven(nodes, _joined_trees).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
