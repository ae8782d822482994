"""Nearest vectors by learned partitions.

On a bounded sample, every vector is linked with its nearest ones, and this
graph is cut into parts of equal size that keep neighbours together.  A small
network learns to tell a vector's part.  It places every row in one partition
and sends each query to several likely ones, whose rows are compared exactly.

Partitions are compared in blocks of bounded size, so neither many rows in one
partition nor many queries for it meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.common import saved

SAMPLE = 6000  # vectors to learn the partitions on
PARTS, PROBES = 16, 13
LINKS = 10
ROWS, QUERIES = 4096, 512  # in a block


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """The places of the ``links`` nearest other vectors of each vector."""
    out = []
    for start in range(0, len(vectors), 512):
        near = vectors[start : start + 512] @ vectors.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        out.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(out)


def halves(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal size by halving along the direction of greatest spread, again and again."""
    out = np.zeros(len(vectors), np.int64)
    if parts > 1:
        centred = vectors - vectors.mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(centred @ direction, kind="stable")
        cut = len(order) * (parts // 2) // parts
        out[order[:cut]] = halves(vectors[order[:cut]], parts // 2)
        out[order[cut:]] = parts // 2 + halves(vectors[order[cut:]], parts - parts // 2)
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into ``parts`` of nearly equal size: each vector moves to the part of most of its neighbours while there is room."""
    part, room = halves(vectors, parts), int(np.ceil(1.1 * len(vectors) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(part), parts))
        np.add.at(votes, (np.repeat(np.arange(len(part)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        votes[np.arange(len(part)), part] += 0.5
        sizes, before = np.zeros(parts, np.int64), part.copy()
        for i in np.argsort(-votes.max(axis=1), kind="stable"):
            part[i] = np.where(sizes < room, votes[i], -1).argmax()
            sizes[part[i]] += 1
        if (part == before).all():
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each part."""

    weights: list[np.ndarray]
    scale: float

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x / self.scale @ self.weights[0] + self.weights[1], 0)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self.hidden(x) @ self.weights[2] + self.weights[3]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train_router(vectors: np.ndarray, targets: np.ndarray, hidden: int = 64, steps: int = 1200, rate: float = 0.01) -> Router:
    """Fit to ``targets``, each vector's shares of neighbours in each part."""
    rng = np.random.default_rng(11)
    dim, parts = vectors.shape[1], targets.shape[1]
    scale = float(np.sqrt(np.mean(vectors**2))) or 1.0
    router = Router([rng.normal(0, dim**-0.5, (dim, hidden)), np.zeros(hidden), np.zeros((hidden, parts)), np.zeros(parts)], scale)
    mean, square = ([np.zeros_like(w) for w in router.weights] for _ in range(2))
    for step in range(1, steps + 1):
        at = rng.integers(len(vectors), size=256)
        x, inner = vectors[at] / scale, router.hidden(vectors[at])
        error = (router.probabilities(vectors[at]) - targets[at]) / len(at)
        back = error @ router.weights[2].T * (inner > 0)
        for k, g in enumerate((x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
            g = g + 1e-4 * router.weights[k]
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g * g
            router.weights[k] = router.weights[k] - rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return router


def learn_partitions(vectors: np.ndarray, parts: int) -> Router:
    """Cut the neighbour graph of ``vectors`` and train a router on the cut."""
    links = min(LINKS, len(vectors) - 1)
    if links < 1:
        return Router([np.zeros((vectors.shape[1], 1)), np.zeros(1), np.zeros((1, parts)), np.zeros(parts)], 1.0)
    graph = neighbour_graph(vectors, links)
    part = balanced_parts(vectors, graph, parts)
    own = np.eye(parts)[part]
    return train_router(vectors, 0.5 * own + 0.5 * own[graph].mean(axis=1))


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that have an id and a finite, non-zero vector as long as most; one row per id."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    found = rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & fine)
    sizes = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size("vector") == (sizes["size"] if sizes else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A row for each list of doubles."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def best_in_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of a block for each of its queries."""
    asks = rows["asks"].to_numpy()
    ids, out = rows["vec_id"].to_numpy(), []
    vectors = np.frombuffer(b"".join(rows["vector"])).reshape(len(rows), -1)
    members, inside = vectors[~asks], ids[~asks]
    if asks.any() and len(members):
        near = vectors[asks] @ members.T
        for query, own, scores in zip(ids[asks], vectors[asks], near, strict=True):
            scores[inside == query] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            # sums of a matrix product differ in the last digits by place, so close ones are summed again
            close = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least) if np.isfinite(least) else 0)) & (scores > -np.inf))
            exact = (members[close] * own).sum(axis=1)
            order = np.lexsort((inside[close], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": inside[close][order], "score": exact[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(rows: DataFrame, asks: Column, k: int = 20, parts: int = PARTS, probes: int = PROBES, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``rows`` (``vec_id``, ``embedding``) where ``asks`` holds.

    The search is approximate: it compares a query with all rows of its
    ``probes`` likeliest of ``parts`` partitions, and of more if these hold too
    few rows.  Returns ``query_id``, ``rank`` (from 1, ties by smaller
    vec_id), ``vec_id`` and ``score``, summed in double precision.

    Rows take no part if their id or vector is null, if the vector is zero, has
    null or non-finite components, or is of another length than most.  Of rows
    that repeat an id one counts.  Other columns are ignored.
    """
    vectors = saved(usable(rows), "vectors")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow().column("vector").combine_chunks()
    router = learn_partitions(matrix(chosen), parts) if len(chosen) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"))
            likely = np.argsort(-router.probabilities(x), axis=1, kind="stable") if len(x) else np.zeros((0, parts), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([v.tobytes() for v in x], pa.binary()), pa.array(list(likely.astype(np.int32)), pa.list_(pa.int32()))],
                ["vec_id", "vector", "likely"])

    placed = saved(vectors.mapInArrow(place, "vec_id long, vector binary, likely array<int>"), "placed")
    members = placed.select("vec_id", "vector", F.get("likely", F.lit(0)).alias("part"))
    sizes = {row["part"]: row["count"] for row in members.groupBy("part").count().collect()}  # one row per partition
    held = F.array(*[F.lit(sizes.get(p, 0)) for p in range(parts)])
    # a partition is visited if it is among the likeliest, or if those before it hold too few rows
    before = F.aggregate(F.slice("likely", 1, F.col("i")), F.lit(0).cast("long"), lambda n, p: n + F.get(held, p))
    visits = placed.where(asks).select("vec_id", "vector", "likely", F.posexplode("likely").alias("i", "part")).where((F.col("i") < probes) | (before <= k))
    visits = visits.select("vec_id", "vector", "part")
    asked = {row["part"]: row["count"] for row in visits.groupBy("part").count().collect()}

    def blocks(counts: dict[int, int], size: int) -> Column:
        return F.get(F.array(*[F.lit(max(1, -(-counts.get(p, 0) // size))) for p in range(parts)]), F.col("part"))

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    m, q = blocks(sizes, ROWS), blocks(asked, QUERIES)
    own = F.xxhash64("vec_id")
    members = members.select("part", F.pmod(own, m).cast("int").alias("m"), every(q).alias("q"), "vec_id", "vector", F.lit(False).alias("asks"))
    visits = visits.select("part", every(m).alias("m"), F.pmod(own, q).cast("int").alias("q"), "vec_id", "vector", F.lit(True).alias("asks"))
    found = members.union(visits).groupBy("part", "m", "q").applyInPandas(lambda rows: best_in_block(rows, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
