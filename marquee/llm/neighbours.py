"""Approximate nearest neighbours by cosine, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed in the leaf
that it reaches by following the nearest centre. A query visits leaves best first:
a priority queue holds the clusters seen so far by their centres' nearness. How
many leaves all queries visit is widened until a set of queries with known
answers, found by comparing them with every vector, reaches the wanted recall.
Vectors of the same direction are filed once, with as many of their smallest ids as a result can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.frames import local_table

BRANCHES = 12
ROUNDS = 8
#: Filed vectors, and queries, that one task compares at once.
BLOCK_ROWS = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


@dataclass
class Tree:
    """Clusters in clusters: a node's centre, and its children or its leaf number."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    @property
    def leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, following the nearest child from the root."""
        at = np.zeros(len(vectors), np.int64)
        open_rows = np.arange(len(vectors))
        while open_rows.size:
            open_rows = open_rows[self.leaf[at[open_rows]] < 0]
            order = open_rows[np.argsort(at[open_rows], kind="stable")]
            for rows in np.split(order, np.flatnonzero(np.diff(at[order])) + 1) if order.size else []:
                below = self.children[at[rows[0]]]
                at[rows] = below[np.argmax(vectors[rows] @ self.centres[below].T, axis=1)]
        return self.leaf[at]

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best first: always on from the nearest centre not yet opened."""
        queue = [(-1.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield int(self.leaf[node])
                continue
            below = self.children[node]
            for nearness, child in zip(self.centres[below] @ query, below.tolist(), strict=True):
                heapq.heappush(queue, (-nearness, child))


def grow(vectors: np.ndarray, leaf_rows: int, seed: int = 7) -> Tree:
    """Split unit vectors by k-means, and every part again, down to parts of at most ``leaf_rows``."""
    random = np.random.default_rng(seed)
    centres, children, leaf, leaves = [vectors.mean(axis=0)], [np.empty(0, np.int64)], [-1], 0
    waiting = [(0, vectors)]
    while waiting:
        node, rows = waiting.pop()
        parts = _kmeans(rows, random) if len(rows) > leaf_rows else []
        if len(parts) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        children[node] = np.arange(len(centres), len(centres) + len(parts))
        for centre, part in parts:
            waiting.append((len(centres), part))
            centres.append(centre)
            children.append(np.empty(0, np.int64))
            leaf.append(-1)
    return Tree(np.array(centres), children, np.array(leaf))


def _kmeans(rows: np.ndarray, random: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    centres = rows[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres))])
        lengths = np.sqrt((sums**2).sum(axis=1, keepdims=True))
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres)
    nearest = np.argmax(rows @ centres.T, axis=1)
    return [(centres[i], rows[nearest == i]) for i in range(len(centres)) if (nearest == i).any()]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def direction(vector: Column) -> Column:
    """A usable vector in double precision, divided by its largest absolute component; equal for all its multiples."""
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    # As a lambda's argument the largest component is found once, not for each component.
    return F.transform(F.array(largest), lambda m: F.transform(vector, lambda x: x.cast("double") / m))[0]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(queries: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``most`` nearest rows: query, row and cosine, which doesn't depend on the block compared."""
    near = queries @ rows.T
    most = min(most, len(rows))
    row = np.argpartition(-near, most - 1, axis=1)[:, :most].ravel()
    query = np.repeat(np.arange(len(queries)), most)
    return query, row, np.einsum("ij,ij->i", queries[query], rows[row])


def nearest(
    vectors: DataFrame,
    queries: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    count: int = 5,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    sample_queries: int = 200,
    leaf_sample: int = 20,
) -> DataFrame:
    """The ``count`` nearest other vectors found for each row that meets ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the cosine in double
    precision, ties going to the smaller id; all others, if there are fewer. Vectors without a
    direction (``usable``), rows without an id and vectors of another length than most
    take no part. Rows equal in id and direction count once; a query never finds its own id. The tree is
    fitted on about ``sample_rows`` vectors and the number of visited leaves on about
    ``sample_queries`` queries; every vector is filed. Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes["size"]).withColumn("vector", direction(F.col("vector")))
    # Of rows that count once, any can ask.
    rows = rows.groupBy("id", "vector").agg(F.bool_or("asks").alias("asks"))
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    filed = (
        rows.withColumn("nth", smallest)
        .where(F.col("nth") <= count + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("group"), "ids", "vector")
        .checkpoint()
    )
    total = filed.count()
    hashed = F.shiftrightunsigned(F.xxhash64("group"), 11)
    sample = filed.where(hashed < int(min(1, sample_rows / total) * (1 << 53))).select("vector").toArrow()
    tree = spark.sparkContext.broadcast(grow(unit(_matrix(sample["vector"])), leaf_sample) if len(sample) else grow(np.ones((1, sizes["size"])), 1))
    kind = filed.schema["vector"].dataType.simpleString()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.value.file(unit(_matrix(batch.column("vector"))))
                yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

    index = filed.mapInArrow(file, f"group long, ids array<long>, vector {kind}, leaf long").checkpoint()
    in_leaf = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    asking = rows.where("asks").select("id", "vector").join(filed.select("group", "vector"), "vector")
    asked = asking.select("group", "vector").dropDuplicates(["group"]).checkpoint()
    visits = _calibrated_visits(index, asked, tree.value, in_leaf, count, recall, sample_queries)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                leaves = [_visited(tree.value, in_leaf, q, visits, count) for q in unit(_matrix(part.column("vector")))]
                each = pa.array(np.repeat(np.arange(part.num_rows), [len(x) for x in leaves]))
                yield part.take(each).append_column("leaf", pa.array(np.concatenate(leaves), pa.int64()))

    probes = asked.mapInArrow(probe, f"group long, vector {kind}, leaf long").checkpoint()
    in_probes = {r["leaf"]: r["count"] for r in probes.groupBy("leaf").count().collect()}
    # A large leaf is compared in blocks: each block of its vectors with each block of its queries.
    blocks = local_table(
        spark,
        [(x, -(-n // BLOCK_ROWS), -(-in_probes[x] // BLOCK_ROWS)) for x, n in in_leaf.items() if x in in_probes],
        "leaf long, row_blocks long, query_blocks long",
    )
    part = F.xxhash64("group")
    filed_blocks = index.join(F.broadcast(blocks), "leaf").select(
        "leaf", F.pmod(part, "row_blocks").alias("rows"), F.explode(F.expr("sequence(0, query_blocks - 1)")).alias("queries"), "ids", "vector"
    )
    probe_blocks = probes.join(F.broadcast(blocks), "leaf").select(
        "leaf", F.explode(F.expr("sequence(0, row_blocks - 1)")).alias("rows"), F.pmod(part, "query_blocks").alias("queries"), "group", "vector"
    )

    def compare(filed_rows: pa.Table, asked_rows: pa.Table) -> pa.Table:
        if not len(filed_rows) or not len(asked_rows):
            return pa.table({"group": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        query, row, score = _best(unit(_matrix(asked_rows["vector"])), unit(_matrix(filed_rows["vector"])), count + 3)
        return pa.table({"group": asked_rows["group"].take(pa.array(query)), "score": score, "ids": filed_rows["ids"].take(pa.array(row))})

    key = ["leaf", "rows", "queries"]
    found = filed_blocks.groupBy(*key).cogroup(probe_blocks.groupBy(*key)).applyInArrow(compare, "group long, score double, ids array<long>")
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "id"))
    lists = (
        found.select("group", "score", F.explode("ids").alias("id"))
        .withColumn("place", place)
        .where(F.col("place") <= count + 1)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.col("id").alias("vec_id"), "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, count)
    return (
        asking.select("id", "group")
        .join(lists, "group")
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "n"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score")
    )


def _visited(tree: Tree, in_leaf: dict[int, int], query: np.ndarray, visits: int, count: int) -> list[int]:
    """The first ``visits`` leaves that hold vectors, and more while those hold too few for a full result."""
    leaves, held = [], 0
    for leaf in tree.visits(query):
        if leaf in in_leaf:
            leaves.append(leaf)
            held += in_leaf[leaf]
            if len(leaves) >= visits and held > count:
                break
    return leaves


def _calibrated_visits(
    index: DataFrame, asked: DataFrame, tree: Tree, in_leaf: dict[int, int], count: int, recall: float, sample: int
) -> int:
    """How many leaves to visit so that the share ``recall`` of true neighbours lies in them."""
    share = min(1, sample / max(1, asked.count()))
    chosen = asked.where(F.shiftrightunsigned(F.xxhash64("group", F.lit(1)), 11) < int(share * (1 << 53))).toArrow()
    if not len(chosen):
        return 1
    ids, queries = chosen["group"].to_numpy(), unit(_matrix(chosen["vector"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, row, score = _best(queries, unit(_matrix(batch.column("vector"))), count + 1)
                other = ids[query] != batch.column("group").to_numpy()[row]
                leaf = batch.column("leaf").to_numpy()[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[other]), pa.array(score[other]), pa.array(leaf[other])], names=["query", "score", "leaf"]
                )

    nearest_first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    truth = (
        index.select("group", "vector", "leaf")
        .mapInArrow(compare, "query long, score double, leaf long")
        .withColumn("place", nearest_first)
        .where(F.col("place") <= count)
        .toArrow()
    )
    if not len(truth):
        return 1
    order = {q: {leaf: i for i, leaf in enumerate(x for x in tree.visits(queries[q]) if x in in_leaf)} for q in set(truth["query"].to_pylist())}
    needed = sorted(order[q][leaf] + 1 for q, leaf in zip(truth["query"].to_pylist(), truth["leaf"].to_pylist(), strict=True))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]
