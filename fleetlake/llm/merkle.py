"""A manifest of a dataset: one digest for all of it, and for every row a proof that it belongs.

Rows are the leaves of hash trees, one for each group, and the roots of these are
the leaves of the tree above.  Every node is labelled with the interval of leaf
ranks that it covers: a node's ancestors are those whose intervals contain its
own, and its siblings are what is left of its parent's interval without it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.places import numbered
from fleetlake.session import cut_lineage

#: Consecutive nodes that share a parent.
FAN = 3
#: Levels of a tree that are built, and joined to their ancestors, together.
BAND = 5
#: Nodes at the bottom of a band under one node at its top: all that a row ever holds.
BLOCK = FAN**BAND


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of the fields, each as its length in bytes, ``:`` and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level from the leaf and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _node(first: Column, last: Column, digest: Column) -> Column:
    return F.struct(first["lo"].alias("lo"), last["hi"].alias("hi"), digest.alias("digest"))


def _parents(nodes: Column) -> Column:
    """The level above ``nodes``: each parent covers the leaves of up to ``FAN`` of them."""

    def parent(i: Column) -> Column:
        run = F.slice(nodes, i + 1, FAN)
        return _node(F.element_at(run, 1), F.element_at(run, -1), F.sha2(_joined(run), 256))

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(FAN)), parent)


def _siblings(levels: Column, node: Column, i: Column) -> Column:
    """Level by level below the top, what the parent's interval covers before and after the node's own.

    ``i`` is the node's number in its block: it tells where in a level the
    parent's interval begins.
    """

    def beside(level: Column, k: Column) -> Column:
        run = F.slice(level, F.floor(i / F.pow(F.lit(FAN), k + 1)).cast("int") * FAN + 1, FAN)
        return F.struct(
            _joined(F.filter(run, lambda n: n["hi"] <= node["lo"])).alias("before"),
            _joined(F.filter(run, lambda n: n["lo"] >= node["hi"])).alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The bands of all trees, from the leaves up, and each ``tree`` with its root (``digest``).

    Leaves have a ``tree``, their rank in it (``place``), the tree's size
    (``group_rows``), a ``digest`` and a ``row`` to carry along.  A tree of few
    levels passes through the upper bands as a single node.
    """
    nodes = nodes.select("tree", F.col("place").alias("lo"), (F.col("place") + 1).alias("hi"), "digest", "row",
                         F.col("group_rows").alias("beside"))
    width, bands = 1, []
    while True:
        bucket = F.expr(f"lo div {width * BLOCK}").alias("bucket")
        member = F.struct("lo", "hi", "digest", "row")
        blocks = nodes.groupBy("tree", bucket, "beside").agg(F.array_sort(F.collect_list(member)).alias("members"))
        # A tree that ends in this band grows until one node is left.
        levels_up = sum((F.size("members") > FAN**k).cast("int") for k in range(BAND))
        levels_up = F.when(F.col("beside") > BLOCK, BAND).otherwise(levels_up)
        bottom = F.transform("members", lambda m: _node(m, m, m["digest"]))
        levels = F.aggregate(
            F.array_repeat(F.lit(0), levels_up), F.array(bottom), lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1))))
        )
        blocks = cut_lineage(blocks.withColumn("levels", levels).withColumn("top", F.element_at(F.element_at("levels", -1), 1)))
        bands.append(blocks)
        if (blocks.agg(F.max("beside")).first()[0] or 0) <= BLOCK:
            return bands, blocks.select("tree", "top.digest")
        width *= BLOCK
        nodes = blocks.select("tree", "top.*", F.lit(None).cast("int").alias("row"), F.expr(f"(beside + {BLOCK - 1}) div {BLOCK}").alias("beside"))


def _descend(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``digest`` and ``row`` with its ``proof``, and ``of`` as ``above`` has it for its tree.

    Band by band from the top, each block joins the node above whose interval
    contains it, and hands that node's proof on to its own nodes.
    """
    width = BLOCK ** len(bands)
    above = above.select("tree", F.lit(0).alias("lo"), F.lit(2**62).alias("hi"), "proof", "of")
    for blocks in reversed(bands):
        over = above.select(
            F.col("tree").alias("_tree"), F.expr(f"lo div {width}").alias("_bucket"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), "proof", "of"
        )
        contained = (F.col("_lo") <= F.col("top.lo")) & (F.col("top.hi") <= F.col("_hi"))
        held = blocks.join(over, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("bucket") == F.col("_bucket")) & contained)
        proved = F.transform(
            "members",
            lambda m, i: F.struct(
                m["lo"].alias("lo"), m["hi"].alias("hi"), m["digest"].alias("digest"), m["row"].alias("row"),
                F.concat(_siblings(F.col("levels"), m, i), F.col("proof")).alias("proof"),
            ),
        )
        above = held.select("tree", "of", F.inline(proved))
        width //= BLOCK
    return above


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document: its ``leaf``, its group's ``subroot``, the ``root`` of all and its ``proof``.

    A leaf is the digest of ``columns``.  In each group leaves ascend by id, and
    every three neighbours get a parent until one node is left; the groups'
    roots, ordered by group (null first), grow into the root in the same way.
    ``fold(leaf, proof)`` gives the root again exactly if nothing has changed.  A
    proof lists for each level the joined digests ``before`` and ``after`` the
    row's own branch.

    Groups of any size are spread over many tasks.  Null ids come first; rows
    that share an id follow their digests, so the root never depends on how rows
    are stored.  An empty table gives no rows.  Columns of ``docs`` reach the
    result only if ``keep`` names them; they can't be called like its own.
    """
    row = F.struct(F.col(id_col), *[F.col(c) for c in keep])
    leaves = docs.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"), leaf_digest(*[F.col(c) for c in columns]).alias("digest"), row.alias("row"))
    bands, subroots = _climb(numbered(leaves, ["tree"], ["id", "digest"]))
    groups = numbered(subroots.withColumnRenamed("tree", "group"), [], ["group"])
    upper, root = _climb(groups.select(F.lit(0).alias("tree"), "place", "group_rows", "digest", F.struct("group").alias("row")))
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    groups = _descend(upper, root.select("tree", no_proof.alias("proof"), F.col("digest").alias("of")))
    above = groups.select(F.col("row.group").alias("tree"), "proof", F.struct(F.col("digest").alias("subroot"), F.col("of").alias("root")).alias("of"))
    return _descend(bands, above).select("row.*", F.col("digest").alias("leaf"), "of.subroot", "of.root", "proof")
