"""Near-duplicate embeddings: vectors linked by cosine, and the components those links make.

Vectors are dealt out to shards, and each shard indexes its own in a navigable small-world graph. Every
pair of shards meets once: a vector searches its own shard and half of the others, and a link found
there counts for both ends. Searches only have to reach a group of linked vectors: all its members are
then compared exactly, block by block, so large groups are counted in full and no pair leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.components import connected_components
from lienflow.llm.navigable_graph import NavigableGraph
from lienflow.session import materialize

COSINE = 0.95
# Share of vectors at exactly that cosine that a search must find; beams widen until it does.
RECALL = 0.98
LEAST_SHARDS = 7
# Vector components in one shard's index (128 MB as doubles); more vectors make more shards.
SHARD_COMPONENTS = 1 << 24
# Cosines compared at once.
BLOCK = 1 << 21


def first_members(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the edges a-b connect it to."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
        a, b = a[apart], b[apart]
    return root


class Shard:
    """One shard's vectors with their links, to each other and to those that come by."""

    def __init__(self, keys: pa.Array, nodes: pa.Array, weights: np.ndarray, vectors: np.ndarray) -> None:
        self.keys, self.nodes, self.weights, self.vectors = keys, nodes, weights, vectors
        self.graph = NavigableGraph(vectors)
        self.graph.audit(COSINE, RECALL)
        near, _ = self.graph.search(vectors)
        at, column = np.nonzero(near >= 0)
        links = self.graph.links()
        a, b = np.concatenate([at, links[0]]), np.concatenate([near[at, column], links[1]])
        linked = np.concatenate([self._linked(a[i:i + BLOCK // 16], b[i:i + BLOCK // 16]) for i in range(0, len(a), BLOCK // 16)])
        self.root = first_members(len(vectors), a[linked], b[linked])
        order = np.argsort(self.root, kind="stable")
        groups, first = np.unique(self.root[order], return_index=True)
        self.members = dict(zip(groups.tolist(), np.split(order, first[1:])))
        self.links = np.zeros(len(vectors), np.int64)
        for members in self.members.values():
            if len(members) > 1:
                self.links[members] = self._count(vectors[members], members)[0] - weights[members]

    def _linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors[a], self.vectors[b]) >= COSINE

    def _count(self, queries: np.ndarray, members: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The weight of the members linked to each query, and of the queries linked to each member."""
        to_queries, to_members = np.zeros(len(queries), np.int64), np.zeros(len(members), np.int64)
        step = max(BLOCK // len(queries), 1)
        for at in range(0, len(members), step):
            part = members[at:at + step]
            linked = queries @ self.vectors[part].T >= COSINE
            to_queries += linked @ self.weights[part]
            if weights is not None:
                to_members[at:at + step] = weights @ linked
        return to_queries, to_members

    def visit(self, keys: pa.Array, nodes: pa.Array, weights: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """The links of another shard's vectors to this one's."""
        near, cosines = self.graph.search(vectors)
        at, column = np.nonzero((near >= 0) & (cosines >= COSINE - 1e-5))
        met = np.unique(np.stack([self.root[near[at, column]], at], axis=1), axis=0)
        found, links, roots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for group, pairs in groupby(met.tolist(), key=lambda pair: pair[0]):
            visitors, members = np.array([q for _, q in pairs]), self.members[group]
            to_visitors, to_members = self._count(vectors[visitors], members, weights[visitors])
            self.links[members] += to_members
            some = to_visitors > 0
            found.append(visitors[some])
            links.append(to_visitors[some])
            roots.append(np.full(some.sum(), group))
        return self._rows(keys, nodes, *map(np.concatenate, (found, links, roots)))

    def own(self) -> pa.RecordBatch:
        """The links of this shard's vectors, once all others have come by."""
        some = np.flatnonzero(self.links)
        return self._rows(self.keys, self.nodes, some, self.links[some], self.root[some])

    def _rows(self, keys: pa.Array, nodes: pa.Array, at: np.ndarray, links: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([keys.take(pa.array(at)), nodes.take(pa.array(at)), self.nodes.take(pa.array(roots)), pa.array(links)], names=["key", "a", "b", "links"])


def unit_vectors(column: pa.ListArray, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the shards in this task. Rows come by shard, each shard's own vectors first."""
    shard, name, held = None, None, []

    def built() -> Shard:
        return Shard(*(pa.concat_arrays(c) if isinstance(c[0], pa.Array) else np.concatenate(c) for c in zip(*held)))

    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "shard", "step")], axis=1)
        marks[:, 2] = marks[:, 2] > 0
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            part, (size, number, visiting) = batch.slice(start, end - start), marks[start].tolist()
            if name != (size, number):
                if held:
                    shard = built()
                if shard:
                    yield shard.own()
                shard, name, held = None, (size, number), []
            rows = (part.column("key"), part.column("node"), part.column("weight").to_numpy(), unit_vectors(part.column("embedding"), size))
            if not visiting:
                held.append(rows)
                continue
            if held:
                shard, held = built(), []
            if shard:  # a shard may be empty
                yield shard.visit(*rows)
    if held:
        shard = built()
    if shard:
        yield shard.own()


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least 0.95. ``n_links`` counts the
    linked rows, equal vectors included; ``component_id`` is the smallest vec_id that links lead to, and
    ``kept`` says that it is the row's own. Only vectors of one length are compared. A vector that is null,
    empty or zero, or holds a null or a value that isn't finite, has no links, nor has a row without
    vec_id: its component_id is its own vec_id. Rows that share a vec_id share a component.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding")
    number = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    # Equal vectors are compared once; two hashes of 64 bits tell the others apart.
    key = F.when(usable, F.concat(F.hex(F.xxhash64(number)), F.lit(":"), F.hex(F.xxhash64(F.lit(1), number))))
    keyed = rows.select("vec_id", "embedding", key.alias("key"))
    distinct = keyed.where("key IS NOT NULL").groupBy("key", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    components = rows.agg(F.coalesce(F.sum(F.greatest(F.size("embedding"), F.lit(0)).cast("long")), F.lit(0))).first()[0]
    shards = max(LEAST_SHARDS, components // SHARD_COMPONENTS) | 1  # odd, so that half of the others is a whole number
    home = F.pmod(F.xxhash64("key"), F.lit(shards))
    dealt = distinct.select("*", F.size("embedding").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards // 2))).alias("step"))
    dealt = dealt.withColumn("shard", ((home + F.col("step")) % shards).cast("int"))
    dealt = dealt.repartition(8 * shards, "size", "shard").sortWithinPartitions("size", "shard", "step")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = materialize(dealt.mapInArrow(compare, f"key string, a {kind}, b {kind}, links long"), "near_vectors")

    roots = connected_components(found.select("a", "b")).withColumnRenamed("root", "component_id")
    groups = keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    groups = groups.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(roots, "node", "left")
    groups = groups.select("key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
