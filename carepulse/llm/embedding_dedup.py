"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on a random direction.  Vectors
close to a border go to both sides, which keeps most near pairs together in one tree, and several
trees find the rest.  Vectors are compared within leaves, and only verified pairs are links.

The upper splits of the trees are fitted to a sample and deal the vectors out to tasks; each task
goes on splitting its share.  Equal vectors are one row from the start.

No direction splits a large group of slightly different copies, so such groups leave the trees.
Vectors within half the greatest angle of a link from one centre are all linked with each other and
need no comparison.  They are compared only with the vectors around them, block by block, and give one
link each to their group instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.components import connected_components
from carepulse.sources.tables import stored

TREES = 5
LEAF = 400
# Vectors that one task may split further, and vectors that the upper splits are fitted to.
TASK_VECTORS, SAMPLE = 20_000, 100_000

# Vectors of one length in which centres of dense groups are looked for, and the part of them that a
# group has at least.
CENTRE_SAMPLE, DENSE = 5_000, 0.002
# Vectors of a dense group, or around one, that a task compares at a time.
BLOCK = 5_000


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps squares within range
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _direction(tree: int, node: int, dim: int) -> np.ndarray:
    x = np.random.default_rng((tree, node)).normal(size=dim)
    return x / np.linalg.norm(x)


def _halves(x: np.ndarray, tree: int, node: int, margin: float, border: float | None = None) -> tuple[float, np.ndarray, np.ndarray]:
    place = x @ _direction(tree, node, x.shape[1])
    border = float(np.median(place)) if border is None else border
    return border, np.flatnonzero(place <= border + margin), np.flatnonzero(place >= border - margin)


def _fit(x: np.ndarray, tree: int, depth: int, margin: float, node: int = 1) -> dict[int, float]:
    """Borders of a tree's upper nodes; node n has the children 2 n and 2 n + 1."""
    if not depth or len(x) < 2:
        return {}
    border, low, high = _halves(x, tree, node, margin)
    return {node: border} | _fit(x[low], tree, depth - 1, margin, 2 * node) | _fit(x[high], tree, depth - 1, margin, 2 * node + 1)


def _leaves(x: np.ndarray, own: np.ndarray, tree: int, node: int, margin: float, borders: dict[int, float] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(node, rows): down to where the given borders end, or to small leaves without them."""
    if node not in borders if borders is not None else len(own) <= LEAF:
        yield node, own
        return
    _, low, high = _halves(x[own], tree, node, margin, borders and borders[node])
    if borders is None and max(len(low), len(high)) > 0.9 * len(own):  # one dense group, compared as it is
        yield node, own
        return
    yield from _leaves(x, own[low], tree, 2 * node, margin, borders)
    yield from _leaves(x, own[high], tree, 2 * node + 1, margin, borders)


def _close(x: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for a in range(0, len(x), 1000):
        i, j = np.nonzero(x[a : a + 1000] @ x[a:].T >= least)
        yield i[i < j] + a, j[i < j] + a


def dense_centres(x: np.ndarray, angle: float) -> np.ndarray:
    """Vectors of a sample that have many others within ``angle``, each outside the others' groups."""
    near = np.concatenate([x[i : i + 500] @ x.T >= math.cos(angle) for i in range(0, len(x), 500)])
    least = max(10, DENSE * len(x))
    centres = []
    while (count := near.sum(1)).max(initial=0) >= least:
        centres.append(int(count.argmax()))
        near[:, near[centres[-1]]] = False
    return x[centres]


def _matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return unit(column.flatten().to_numpy().reshape(-1, dim))


def _around_centres(centres: dict[int, np.ndarray], angle: float):
    """For every vector its own group, if any, and the groups around which it stands.

    Two groups meet where the one with the smaller number is compared."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(length).tolist():
                alike = batch.take(pa.array(np.flatnonzero(length == dim)))
                rows = np.arange(len(alike))
                own, around = np.full(len(alike), -1), (rows[:0], rows[:0])
                if len(centres.get(dim, ())):
                    apart = np.arccos(np.clip(_matrix(alike["embedding"], dim) @ centres[dim].T, -1, 1))
                    nearest = apart.argmin(1)
                    own = np.where(apart[rows, nearest] <= angle, nearest, -1)
                    number = np.arange(apart.shape[1])
                    around = np.nonzero((apart <= 3 * angle + 1e-6) & ((own[:, None] < 0) | (number < own[:, None])))
                for row, group, inside in ((rows, own, True), (*around, False)):
                    part = alike.take(pa.array(row))
                    yield pa.record_batch({"dim": np.full(len(row), dim, np.int32), "centre": group, "inside": np.full(len(row), inside), **{c: part[c] for c in ("class", "copies", "embedding")}})

    return assign


def _dense_links(assigned: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that hold dense groups together, and (class, others) that sum up to the number of
    vectors linked with each."""
    groups = assigned.where("inside and centre >= 0").groupBy("dim", "centre").agg(F.min("class").alias("first"), F.sum("copies").alias("all"), F.count(F.lit(1)).alias("n"))
    around = assigned.where("not inside").groupBy("dim", "centre").agg(F.count(F.lit(1)).alias("n_around"))
    # At most one row for each centre.
    groups = F.broadcast(stored(groups.join(around, ["dim", "centre"], "left"), "dense-groups"))
    members = assigned.join(groups, ["dim", "centre"]).where("n_around > 0 or inside")
    inside = members.where("inside")
    other = F.expr(f"sequence(0L, (if(inside, n_around, n) - 1) div {BLOCK})")
    blocks = F.expr(f"pmod(xxhash64(class), (if(inside, n, n_around) - 1) div {BLOCK} + 1)")
    pairs = members.where("n_around > 0").withColumn("own", blocks).withColumn("other", F.explode(other))
    pairs = pairs.select("dim", "centre", F.expr("if(inside, own, other)").alias("i"), F.expr("if(inside, other, own)").alias("j"), "inside", "class", "copies", "embedding")

    def compare(block: pa.Table) -> pa.Table:
        dim, within = block["dim"][0].as_py(), block["inside"].to_numpy()
        x, ids, copies = _matrix(block["embedding"], dim), block["class"].to_numpy(), block["copies"].to_numpy()
        a, b = np.flatnonzero(within), np.flatnonzero(~within)
        others, link = np.zeros(len(x), np.int64), np.full(len(x), -1)
        for at in range(0, len(b), 1000):
            some = b[at : at + 1000]
            close = x[some] @ x[a].T >= least
            others[some] = close @ copies[a]
            others[a] += copies[some] @ close
            linked = np.flatnonzero(close.any(1))
            link[some[linked]] = a[close[linked].argmax(1)]
        found = np.flatnonzero(others)
        return pa.table({"class": ids[found], "others": others[found], "link": pa.array(ids[link[found]], mask=link[found] < 0)})

    met = stored(pairs.groupBy("dim", "centre", "i", "j").applyInArrow(compare, "class long, others long, link long"), "dense-neighbours")
    links = inside.where("class != first").select(F.col("first").alias("a"), F.col("class").alias("b")).unionByName(met.where("link is not null").select(F.col("link").alias("a"), F.col("class").alias("b")))
    return links, inside.select("class", (F.col("all") - F.col("copies")).alias("others")).unionByName(met.select("class", "others"))


def near_duplicates(embeddings: DataFrame, least: float = 0.95, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two vectors are linked if their cosine is at least ``least``; n_links counts a vector's links,
    component_id is the smallest vec_id that it reaches, and kept marks that one vector of each
    group.  Vectors that are NULL, zero, or hold NULL or non-finite components link with nothing, and
    vectors link with those of their own length only, for which each length has its own forest.
    Other columns are ignored; each row needs its own vec_id, and an empty table gives no rows.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    classes = vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "different-vectors")

    # Half the angle of the weakest link, less what rounding may take.
    angle = math.acos(least) / 2 - 1e-7
    centres = {}
    for dim, n in classes.groupBy(F.size("embedding")).count().where("count >= 10").collect():
        some = classes.where((F.size("embedding") == dim) & (F.pmod(F.xxhash64("class", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * CENTRE_SAMPLE / n))
        some = some.select("embedding").toArrow()
        if len(some):
            centres[dim] = dense_centres(_matrix(some["embedding"], dim), angle)
    assigned = stored(classes.mapInArrow(_around_centres(centres, angle), "dim int, centre long, inside boolean, class long, copies long, embedding array<double>"), "vectors-by-group")
    dense_links, dense_others = _dense_links(assigned, least)
    scattered = assigned.where("inside and centre < 0").select("class", "embedding")

    def margin(dim: int) -> float:
        return math.sqrt(2 - 2 * least) / math.sqrt(dim)

    # Lengths with more vectors than one task splits; all others start at the root.
    borders: dict[int, list[dict[int, float]]] = {}
    for dim, n in scattered.groupBy(F.size("embedding")).count().where(F.col("count") > TASK_VECTORS).collect():
        alike = scattered.where(F.size("embedding") == dim)
        sample = alike.where(F.pmod(F.xxhash64("class"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / n).select("embedding").toArrow()["embedding"].combine_chunks()
        sample = _matrix(sample, dim)
        borders[dim] = [_fit(sample, tree, math.ceil(math.log2(n / TASK_VECTORS)), margin(dim)) for tree in range(trees)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(length).tolist():
                alike = batch.take(pa.array(np.flatnonzero(length == dim)))
                x = _matrix(alike["embedding"], dim)
                for tree in range(trees):
                    for node, own in _leaves(x, np.arange(len(x)), tree, 1, margin(dim), borders[dim][tree] if dim in borders else {}):
                        part = {"dim": np.full(len(own), dim, np.int32), "tree": np.full(len(own), tree, np.int32), "node": np.full(len(own), node)}
                        rows = pa.array(own)
                        yield pa.record_batch(part | {"class": alike["class"].take(rows), "embedding": alike["embedding"].take(rows)})

    def compare(leaf: pa.Table) -> pa.Table:
        dim = leaf["dim"][0].as_py()
        x = _matrix(leaf["embedding"], dim)
        ids, tree, node = leaf["class"].to_numpy(), leaf["tree"][0].as_py(), leaf["node"][0].as_py()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, own in _leaves(x, np.arange(len(x)), tree, node, margin(dim)):
            for i, j in _close(x[own], least):
                a.append(np.minimum(ids[own[i]], ids[own[j]]))
                b.append(np.maximum(ids[own[i]], ids[own[j]]))
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    dealt = scattered.mapInArrow(deal, "dim int, tree int, node long, class long, embedding array<double>")
    links = stored(dealt.groupBy("dim", "tree", "node").applyInArrow(compare, "a long, b long").distinct(), "vector-links")
    both = links.unionByName(links.selectExpr("b a", "a b"))
    copies = classes.select(F.col("class").alias("b"), "copies")
    others = both.join(copies, "b").selectExpr("a class", "copies others").unionByName(dense_others).groupBy("class").agg(F.sum("others").alias("others"))
    groups = connected_components(links.unionByName(dense_links)).withColumnRenamed("id", "class")
    classes = stored(classes.join(others, "class", "left").join(groups, "class", "left"), "vector-groups")
    found = vectors.withColumn("sound", sound).join(classes.withColumn("sound", F.lit(True)), ["sound", "embedding"], "left")
    component = F.coalesce("component", "class", "vec_id")
    return found.select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
