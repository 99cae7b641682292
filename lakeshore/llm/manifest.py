"""A manifest of a corpus: hash trees over its documents, and proofs that one of them belongs to it.

The leaves of a tree are cut into aligned blocks.  One builder makes each block and
appends its nodes to a log in the order in which they complete, which is postorder, so
where a node stands follows from the sizes of the subtrees before it, and a proof reads
the siblings that it needs straight from there.  The last nodes of all blocks are the
leaves of the next tier, until one node is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.llm.frames import hold, read, running_totals

#: Children of a node, levels that one builder adds, and leaves of its block.
RUN, HEIGHT = 8, 3
BLOCK = RUN ** HEIGHT
#: Characters of a digest.
WIDTH = 64

LOG = "tree string, block long, leaves long, total long, nodes string"
STEPS = "array<struct<left:string,right:string>>"
PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*values: Column) -> Column:
    """SHA-256 over all values, each preceded by its length in bytes, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def height_of(total: int) -> int:
    """Levels above the leaves in one block of a tree with ``total`` leaves."""
    return next((h for h in range(HEIGHT) if RUN ** h >= total), HEIGHT)


def completed(leaves: Sequence[str], height: int) -> Iterator[str]:
    """All nodes of a block in the order in which they complete."""
    waiting: list[list[str]] = [[] for _ in range(height)]

    def add(node: str, level: int) -> Iterator[str]:
        yield node
        if level < height:
            waiting[level].append(node)
            if len(waiting[level]) == RUN:
                yield from close(level)

    def close(level: int) -> Iterator[str]:
        parent = sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        yield from add(parent, level + 1)

    for leaf in leaves:
        yield from add(leaf, 0)
    for level in range(height):
        if waiting[level]:
            yield from close(level)


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Where the log of a block has its node number ``index`` of a level."""
    start = index * RUN ** level
    end = min(start + RUN ** level, leaves)
    own_and_below = sum(-(-end // RUN ** m) for m in range(level + 1))
    return own_and_below + sum(start // RUN ** m for m in range(level + 1, height + 1)) - 1


def write_log(leaves: DataFrame) -> list[DataFrame]:
    """``tree, block, leaves, total, nodes`` for each block, one frame for each tier.

    ``leaves`` has the columns ``tree``, ``at`` (numbered from 0), ``total`` and ``node``.
    """
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, at, total = (block[name][0].as_py() for name in ("tree", "at", "total"))
        nodes = "".join(completed(block["node"].to_pylist(), height_of(total)))
        return pa.table({"tree": [tree], "block": [at // BLOCK], "leaves": [len(block)], "total": [total], "nodes": [nodes]})

    tiers, largest = [], leaves.agg(F.max("total")).first()[0] or 0
    while True:
        log = hold(leaves.select("tree", "at", "total", "node").groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInArrow(build, LOG))
        tiers.append(log)
        if largest <= BLOCK:
            return tiers
        largest = -(-largest // BLOCK)
        leaves = log.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                            F.substring("nodes", -WIDTH, WIDTH).alias("node"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, node``: the root of each tree."""
    return tiers[-1].select("tree", F.substring("nodes", -WIDTH, WIDTH).alias("node"))


def prove(tiers: list[DataFrame], asked: DataFrame, beyond: DataFrame | None = None) -> DataFrame:
    """Add to each row of ``asked`` the ``proof`` of the leaf ``at`` of ``tree``, and the root ``top`` of that tree.

    A proof has one step for each level: the digests to the left and to the right of
    the node in its run.  Where the roots are leaves of a larger tree, ``beyond`` has their own proofs, by
    ``tree``, and proofs go on with those.
    """
    above = roots(tiers).select("tree", F.lit(0).cast("long").alias("block"), F.col("node").alias("top"))
    above = above.join(beyond.select("tree", F.col("proof").alias("above")), "tree") if beyond else above.withColumn(
        "above", F.array().cast(STEPS))
    for tier in reversed(range(len(tiers))):
        rows = tiers[tier - 1].select("tree", F.col("block").alias("at")) if tier else asked
        found = _with_steps(tiers[tier].join(above, ["tree", "block"]), rows)
        above = found.select("tree", F.col("at").alias("block"), "top", F.col("proof").alias("above"))
    return found


def _with_steps(log: DataFrame, asked: DataFrame) -> DataFrame:
    def extract(rows: pa.Table, log: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.append_column("top", pa.array([], pa.string())).append_column("proof", pa.array([], PROOF))
        leaves, total, nodes, top, above = (log[name][0].as_py() for name in ("leaves", "total", "nodes", "top", "above"))
        height, runs, proofs = height_of(total), {}, []
        for at in rows["at"].to_pylist():
            index, steps = at % BLOCK, []
            for level in range(height):
                run, place = divmod(index, RUN)
                if (level, run) not in runs:
                    last = min(RUN * (run + 1), -(-leaves // RUN ** level))
                    places = [WIDTH * position(level, i, leaves, height) for i in range(RUN * run, last)]
                    runs[level, run] = "".join(nodes[p:p + WIDTH] for p in places)
                found = runs[level, run]
                steps.append({"left": found[:WIDTH * place], "right": found[WIDTH * (place + 1):]})
                index = run
            proofs.append(steps + above)
        return rows.append_column("top", pa.array([top] * len(rows))).append_column("proof", pa.array(proofs, PROOF))

    schema = StructType(asked.schema.fields + StructType.fromDDL(f"top string, proof {STEPS}").fields)
    return asked.groupBy("tree", F.floor(F.col("at") / BLOCK)).cogroup(log.groupBy("tree", "block")).applyInArrow(extract, schema)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proven(leaves: DataFrame, by: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``proof`` added.

    There is one tree for each value of ``by``, null included, whose leaves are the
    digests in column ``leaf``, by ``order`` and then by digest.  Their roots, null
    first and then by the bytes of ``by``, are the leaves of one more tree, which ends in
    ``root``.  Each ``RUN`` neighbours have one parent, the last ones also if they are
    fewer, and a lone leaf is its own root.  Every row is a leaf, repeated ones too.
    Columns of the input that are called subroot, root or proof are replaced.  An empty
    table has no rows and no root.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    # No value of ``by`` gives an empty string, so null has a tree of its own, which comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    rows = running_totals(leaves.select(tree.alias("tree"), F.col(leaf).alias("node"), F.struct("*").alias("row")),
                          "tree", [*[f"row.{c}" for c in order], "node"], F.lit(1))
    rows = hold(rows.withColumnRenamed("before", "at"))
    tiers = write_log(rows)
    subroots = running_totals(roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"),
                              "tree", ["name"], F.lit(1)).withColumnRenamed("before", "at")
    subroots = hold(subroots)
    upper = write_log(subroots)
    root = roots(upper).first()
    # Languages or sources are few and one may have most documents, so their proofs join the logs, not the documents.
    beyond = prove(upper, subroots).select(F.col("name").alias("tree"), "proof")
    return prove(tiers, rows.select("tree", "at", "row"), beyond).select(
        "row.*", F.col("top").alias("subroot"), F.lit(root["node"] if root else None).alias("root"), "proof")


def audited_documents(spark: SparkSession, root: str) -> DataFrame:
    """Check the ``documents`` table under ``root`` against its own manifest after some texts were altered.

    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: every third
    document, by the checksum of its id, is presented with its letters A-Z in lower
    case, and ``folded_root`` is where that leads.  Documents without such letters are
    the same as before and pass.
    """
    docs = read(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", LETTERS, LETTERS.lower())
    leaves = docs.select("doc_id", "lang", digest(*map(F.col, fields), F.col("text")).alias("leaf"),
                         F.when(altered, digest(*map(F.col, fields), lower)).alias("presented"))
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    found = proven(leaves, "lang", ["doc_id"]).withColumn(
        "folded_root", fold(F.coalesce("presented", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
