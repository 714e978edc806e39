"""Approximate nearest neighbours: learned partitions of a neighbour graph, exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import stored

#: Vectors, and queries, that one task compares with each other.
BLOCK = 4096


@dataclass(frozen=True)
class Router:
    """A linear classifier from a vector to the odds of each partition, and how many to search."""

    weights: np.ndarray  # [dimensions + 1, partitions]
    probes: int

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights[:-1] + self.weights[-1]


def balanced_partitions(graph: np.ndarray, parts: int, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """A part for each node of a neighbour graph ([nodes, neighbours]): few cut edges, near-equal sizes.

    Starts from a random balanced deal. Each round the nodes move, those with the most to gain
    first, to the part that holds most of their neighbours and has room: 5 % above the mean.
    """
    rng = np.random.default_rng(seed)
    n = len(graph)
    part = rng.permutation(np.arange(n) % parts)
    room = int(np.ceil(n / parts * 1.05))
    both = np.concatenate([np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()], 1),
                           np.stack([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])], 1)])
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (both[:, 0], part[both[:, 1]]), 1)
        gain = votes.max(axis=1) - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for node in np.argsort(-gain):
            if gain[node] <= 0:
                break
            best = int(np.argmax(np.where(sizes < room, votes[node], -1)))
            if votes[node, best] > votes[node, part[node]]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node], moved = best, moved + 1
        if moved < n / 200:
            break
    return part


def train(sample: np.ndarray, parts: int = 16, near: int = 20, recall: float = 0.95, seed: int = 0) -> Router:
    """Fit a router on a sample of vectors.

    The exact neighbour graph of the sample is cut into balanced parts, and a softmax
    classifier learns each vector's part. ``probes`` is the least number of most probable
    parts that hold the share ``recall`` of the sample's neighbours.
    """
    n = len(sample)
    parts = max(1, min(parts, n // 50))
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    products = sample @ sample.T
    np.fill_diagonal(products, -np.inf)
    graph = np.argpartition(-products, near, axis=1)[:, :near]
    part = balanced_partitions(graph, parts, seed=seed)
    scale = 1 / max(float(np.sqrt((sample**2).sum(axis=1).mean())), 1e-300)
    inputs = np.hstack([sample * scale, np.ones((n, 1))])
    target, weights = np.eye(parts)[part], np.zeros((inputs.shape[1], parts))
    for _ in range(300):
        logits = inputs @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights += 10.0 * (inputs.T @ (target - chance) / n - 1e-4 * weights)
    order = np.argsort(-(inputs @ weights), axis=1)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(parts)[None, :].repeat(n, 0), 1)
    home = order[:, 0]  # where the classifier, not the graph, puts a vector
    hits = np.sort(rank[np.arange(n)[:, None], home[graph]].ravel())
    probes = int(hits[min(len(hits) - 1, int(recall * len(hits)))]) + 1
    weights[:-1] *= scale
    return Router(weights, probes)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (double) of the vectors that can be compared: finite, complete and not zero."""
    whole = F.col("embedding").cast("array<double>")
    good = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("embedding")) \
        .where(good & F.exists("embedding", lambda x: x != 0))


def top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k vectors of largest inner product for each query, ties to smaller ids, the query itself left out.

    A matrix product finds who may be among them; their scores are then summed one by one, in
    an order that doesn't depend on a vector's place, so equal vectors have equal scores.
    """
    found = []
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(queries), -np.inf)
    slack = 1e-12 * np.abs(queries).sum(axis=1) * max(np.abs(vectors).max(), 1e-300)
    for i, query in enumerate(query_ids):
        near = np.flatnonzero((rough[i] >= least[i] - slack[i]) & (rough[i] > -np.inf))
        scores = (vectors[near] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, parts: int = 16, sample: int = 4000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query, by inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among them. The router
    is fitted on about ``sample`` vectors, drawn by a hash of their id; all vectors are then
    indexed, each in its most probable partition. Queries go to several partitions and are
    compared exactly with every vector there. Vectors and queries meet in blocks that never grow,
    so a partition with a third of all vectors, or of all queries, is only more blocks. Vectors that are null, zero or not finite take no
    part; repeated rows take part once per row. Fewer candidates than k all return.
    """
    rows = stored(usable(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    n = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(n, 1)))) \
        .select("embedding").limit(2 * sample).toPandas()["embedding"]
    router = train(np.stack(drawn.to_list()), parts) if len(drawn) else Router(np.zeros((1, 1)), 1)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                odds = router.odds(np.stack(batch["embedding"].to_list())) if router.weights.shape[1] > 1 else np.zeros((len(batch), 1))
                yield batch.assign(parts=list(np.argsort(-odds, axis=1, kind="stable")[:, :router.probes].astype(np.int32)))

    routed = stored(rows.mapInPandas(route, "vec_id long, embedding array<double>, is_query boolean, parts array<int>"), "routed")
    home = routed.withColumn("part", F.col("parts")[0])
    asked = routed.where("is_query").select(F.explode("parts").alias("part"), "vec_id", "embedding")

    def counted(rows: DataFrame) -> F.Column:
        """How many blocks the rows of each part make."""
        sizes = rows.groupBy("part").count().collect()  # a row for each partition
        return F.create_map(*[F.lit(int(x)) for r in sizes for x in (r.part, -(-r["count"] // BLOCK))]) if sizes else F.create_map(F.lit(0), F.lit(1))

    def dealt(rows: DataFrame, own: F.Column, other: F.Column, names: list[str]) -> DataFrame:
        """Each row in one of its own blocks, once for every block of the other side."""
        return rows.where(other[F.col("part")].isNotNull()).select(
            "part", F.pmod(F.xxhash64("vec_id"), own[F.col("part")]).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), other[F.col("part")] - 1)).alias(names[1]), "vec_id", "embedding")

    home = home.select("part", "vec_id", "embedding")
    blocks, query_blocks = counted(home), counted(asked)
    indexed = dealt(home, blocks, query_blocks, ["block", "query_block"])
    asked = dealt(asked, query_blocks, blocks, ["query_block", "block"])

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        those, ids = np.stack(block["embedding"].to_list()), block["vec_id"].to_numpy()
        return pd.concat([top(np.stack(q["embedding"].to_list()), q["vec_id"].to_numpy(), those, ids, k)
                          for q in (queries.iloc[i:i + 512] for i in range(0, len(queries), 512))])

    found = asked.groupBy("part", "block", "query_block").cogroup(indexed.groupBy("part", "block", "query_block")) \
        .applyInPandas(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
