"""Near-duplicate vectors by cosine, compared in cells of similar direction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from lakeshore.llm.frames import hold, read
from lakeshore.llm.links import connected

#: Vectors compared with each other at once, and vectors that the cells are fitted on.
BLOCK, SAMPLE = 2048, 20_000
#: Every vector travels once for each group, so there are few of them, but no more than so many numbers in one.
GROUPS, NUMBERS = 6, 1 << 23


def directed_vectors(vectors: DataFrame) -> DataFrame:
    """``row, vec_id, vector``: the vectors as they are, but null where there is no direction."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    wide = F.col("embedding") if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else F.col("embedding").cast("array<double>")
    return vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                          F.when(finite & F.exists("embedding", lambda x: x != 0), wide).alias("vector"))


def _units(numbers: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of length one in double precision."""
    data = numbers.astype(float).reshape(count, -1)
    data /= np.abs(data).max(1, keepdims=True)
    return data / np.sqrt((data * data).sum(1, keepdims=True))


def fit_cells(vectors: DataFrame, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on about ``SAMPLE`` of ``count`` vectors: one direction for each cell."""
    drawn = vectors.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < math.ceil(min(1.0, SAMPLE / max(1, count)) * 1_000_000))
    rows = drawn.select("vector").collect() or [vectors.select("vector").first()]
    data = _units(np.array([r["vector"] for r in rows]), len(rows))
    cells = data[np.random.default_rng(1).permutation(len(data))[:max(1, round(math.sqrt(count) / 8))]]
    for _ in range(rounds):
        near = (data @ cells.T).argmax(1)
        sums = np.zeros_like(cells)
        np.add.at(sums, near, data)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        cells = np.where(length > 0, sums / np.maximum(length, 1e-300), cells)
    return cells


def _components(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of the numbers ``a`` and ``b`` that each row reaches over the links of one block."""
    largest = np.iinfo(np.int64).max
    while True:
        of_b = np.minimum(b, np.where(linked, a[:, None], largest).min(0))
        of_a = np.minimum(a, np.where(linked, of_b[None], largest).min(1))
        if (of_a == a).all() and (of_b == b).all():
            return a, b
        a, b = of_a, of_b


class _Side:
    """One group of vectors in the order of their cells, cut into blocks.

    For linked x and y at home in cells c and d, (x - y)(c - d) is at most |x - y||c - d|.
    So x is no further than half of that from preferring d, or y from preferring c.  Each
    vector visits all cells within that margin, and blocks need no comparison if none of
    their vectors visits a cell where the other block has one at home.
    """

    def __init__(self, own: pa.Table, cells: np.ndarray, similarity: float) -> None:
        units = _units(own["vector"].combine_chunks().flatten().to_numpy(), len(own))
        apart = np.linalg.norm(cells[:, None] - cells[None], axis=2) * math.sqrt(2 - 2 * similarity) / 2 + 1e-9
        home = np.concatenate([(units[at:at + BLOCK] @ cells.T).argmax(1) for at in range(0, len(units), BLOCK)])
        order = home.argsort(kind="stable")
        self.units, self.rows, home = units[order], own["row"].to_numpy()[order], home[order]
        self.narrow = self.units.astype(np.float32)
        self.root, self.links = self.rows.copy(), np.zeros(len(order), np.int64)
        self.blocks = []
        for at in range(0, len(order), BLOCK):
            part = slice(at, at + BLOCK)
            towards = self.units[part] @ cells.T
            visits = towards.max(1, keepdims=True) - towards <= apart[home[part]]
            self.blocks.append((at, np.bincount(home[part], minlength=len(cells)) > 0, visits.any(0)))


def _compare(pairs: pa.Table, similarity: float, cells: np.ndarray) -> pa.Table:
    """Links between two groups: how many each row has, and one chain of links for each set of connected rows."""
    low, high = pairs["low"][0], pairs["high"][0]
    a = _Side(pairs.filter(pc.equal(pairs["group"], low)), cells, similarity) if pc.any(pc.equal(pairs["group"], low)).as_py() else None
    b = a if low == high else _Side(pairs.filter(pc.equal(pairs["group"], high)), cells, similarity) if pc.any(
        pc.equal(pairs["group"], high)).as_py() else None
    chains = [np.zeros((0, 2), np.int64)]
    # Single precision is off by less than this, and whatever passes is compared in double precision.
    bound = np.float32(similarity - 1e-6 - 2.5e-7 * cells.shape[1])
    for at_a, homes_a, visits_a in a.blocks if a and b else []:
        for at_b, homes_b, visits_b in b.blocks:
            if (a is b and at_b < at_a) or not ((visits_a & homes_b).any() or (visits_b & homes_a).any()):
                continue
            near = a.narrow[at_a:at_a + BLOCK] @ b.narrow[at_b:at_b + BLOCK].T >= bound
            itself = a is b and at_a == at_b
            if itself:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            left, right = at_a + np.flatnonzero(near.any(1)), at_b + np.flatnonzero(near.any(0))
            linked = a.units[left] @ b.units[right].T >= similarity
            same = (left[:, None] == right[None]) & itself
            a.links[left] += (linked & ~same).sum(1)
            if not itself:
                b.links[right] += linked.sum(0)
            before = np.concatenate([a.root[left], b.root[right]])
            a.root[left], b.root[right] = _components(linked | same, a.root[left], b.root[right])
            after = np.concatenate([a.root[left], b.root[right]])
            chains.append(np.unique(np.stack([before, after], 1)[before != after], axis=0))
    counted = [(side.rows[side.links > 0], side.links[side.links > 0]) for side in ([a] if a is b else [a, b]) if side]
    rows, links = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*counted) if counted else ([], [])))
    starts, ends = np.concatenate(chains).T
    return pa.table({"a": pa.array(np.append(rows, starts), pa.int64()),
                     "b": pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(ends, pa.int64())]),
                     "n": pa.array(np.append(links, np.zeros_like(starts)), pa.int64())})


def _meetings(vectors: DataFrame, count: int, length: int) -> DataFrame:
    """The vectors in groups, each once for every pair ``low, high`` of groups that its own is in."""
    groups = max(min(GROUPS, math.ceil(count / BLOCK)), math.ceil(count * length / NUMBERS))
    grid = vectors.select("row", "vector", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return grid.select(F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), "group", "row", "vector")


def linked_vectors(vectors: DataFrame, similarity: float) -> DataFrame:
    """``a, b, n``: links found for row ``a``, and links between rows that join the same sets as all of them."""
    vectors = vectors.where("vector is not null")
    count, length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    cells = fit_cells(vectors, count)
    return _meetings(vectors, count, length).groupBy("low", "high").applyInArrow(
        lambda pairs: _compare(pairs, similarity, cells), "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: links by cosine, and one vector kept of each group.

    Two vectors link when their cosine in double precision is at least
    ``similarity``; ``component_id`` is the smallest vec_id reachable over links, and
    ``kept`` marks the vector that bears it.  Vectors that are null, zero or have a
    component that is null or not finite link with nothing.  Rows that repeat a
    vec_id are vectors of their own.  All vectors must have the same length.

    No link is missed: cells only save comparisons, and how many depends on how much
    the vectors cluster.  Each pair of a few groups of vectors meets in one task, which compares
    them in blocks, and only counts and one chain for each set of connected vectors leave it.
    """
    units = hold(directed_vectors(vectors))
    if units.where("vector is not null").isEmpty():
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.col("vec_id").isNotNull().alias("kept"))
    links = hold(linked_vectors(units, similarity))
    counts = links.groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    roots = connected(links.where("b is not null"), "a", "b")
    rows = units.select("row", "vec_id").join(counts, "row", "left").join(
        roots, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    names = rows.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return rows.join(names, "root").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table under ``root``."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))
