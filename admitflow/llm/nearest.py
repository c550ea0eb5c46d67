"""Approximate nearest neighbours through learned partitions.

A bounded sample of vectors is linked to a graph of nearest neighbours, and the
graph is cut into parts of about equal size with few links between them. A
small softmax classifier learns from a vector which parts its neighbours lie in;
vectors held out of its training decide when to stop and how sure it may be. Parts that still hold many vectors are cut again in the same way, each by a
sample of its own, so their number grows with the table. Every vector is filed
under its likeliest part; a query goes to its several likeliest parts, where exact
inner products rank the candidates.

Vectors and queries of a part meet in blocks of limited size, each block returns
only its best rows per query, and a part that holds very many vectors is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Vectors and queries that meet at once.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024
#: Random directions whose rectified products the classifier sees beside the vector itself.
DIRECTIONS = 256


@dataclass
class PartitionModel:
    """Softmax weights, one column a part and one row for each of the ``inputs``."""

    weights: np.ndarray

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        """By direction alone: a longer query has the same neighbours."""
        return inputs(vectors) @ self.weights


@dataclass
class PartitionTree:
    """The cuts made so far, outer ones first: the part that was cut, its classifier, and the number of its first new part.

    The whole table is part 0.
    """

    cuts: list[tuple[int, PartitionModel, int]]

    def likeliest(self, vectors: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Follow the cuts from the part that each vector is filed under."""
        parts = parts.copy()
        for cut, model, first in self.cuts:
            here = parts == cut
            if here.any():
                parts[here] = first + model.odds(vectors[here]).argmax(1)
        return parts

    def chances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts that are not cut, and each vector's chances of having its neighbours there."""
        found = {0: np.ones(len(vectors))}
        for cut, model, first in self.cuts:
            share = _softmax(model.odds(vectors)) * found.pop(cut)[:, None]
            found.update({first + k: column for k, column in enumerate(share.T)})
        return np.array([*found]), np.column_stack([*found.values()])


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors, none of them zero, scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache
def _directions(dimension: int) -> np.ndarray:
    return np.random.default_rng(2).normal(size=(dimension, DIRECTIONS))


def inputs(vectors: np.ndarray) -> np.ndarray:
    """What the classifier sees: with the bent products it can also tell parts apart that no plane divides."""
    scaled = unit(vectors)
    return np.column_stack([scaled, np.ones(len(scaled)), np.maximum(scaled @ _directions(scaled.shape[1]) - 0.5, 0)])


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Row numbers of each vector's neighbours of largest inner product, without itself."""
    out = np.empty((len(vectors), degree), np.int64)
    for low in range(0, len(vectors), 1024):
        nearness = vectors[low : low + 1024] @ vectors.T
        nearness[np.arange(len(nearness)), low + np.arange(len(nearness))] = -np.inf
        out[low : low + 1024] = np.argpartition(-nearness, degree - 1, 1)[:, :degree]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of at most 1.1 times the mean size.

    Parts first grow one after the other along the links. Then vertices move to
    the part that holds most of their neighbours, those that gain most first, as
    far as there is room.
    """
    n = len(graph)
    room, part, waiting, count = int(np.ceil(1.1 * n / parts)), np.full(n, -1), [], 0
    for start in range(n):
        waiting.append(start)
        while waiting:
            vertex = waiting.pop(0)
            if part[vertex] < 0:
                part[vertex] = count * parts // n
                count += 1
                waiting += [x for x in graph[vertex] if part[x] < 0]
    sizes, rows = np.bincount(part, minlength=parts), np.repeat(np.arange(n), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (rows, part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), part[rows]), 1)
        gain, moved = votes.max(1) - votes[np.arange(n), part], 0
        for vertex in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[vertex].argmax())
            if sizes[to] < room:
                sizes[part[vertex]] -= 1
                sizes[to] += 1
                part[vertex], moved = to, moved + 1
        if not moved:
            break
    return part


def fit_partitions(sample: np.ndarray, parts: int, degree: int = 10, steps: int = 300) -> PartitionModel:
    """Cut the sample's graph and train the classifier on where each vector and its neighbours lie.

    A fifth of the sample only measures how well the parts of neighbours are foretold.
    The best weights by that measure are kept, scaled so that their chances are true ones.
    """
    sample = np.unique(sample, axis=0)
    sample = sample[np.random.default_rng(1).permutation(len(sample))]
    if parts < 2 or len(sample) <= max(degree, parts):
        return PartitionModel(np.zeros((inputs(sample[:1]).shape[1], 1)))
    graph = neighbour_graph(sample, degree)
    part = balanced_parts(graph, parts)
    around = np.zeros((len(sample), parts))
    np.add.at(around, (np.repeat(np.arange(len(sample)), degree), part[graph.ravel()]), 1 / degree)
    target = (around + np.eye(parts)[part]) / 2
    seen, held = inputs(sample), len(sample) // 5
    weights, mean, square = np.zeros((seen.shape[1], parts)), 0.0, 0.0
    least, best = np.inf, weights
    for step in range(1, steps + 1):  # Adam
        slope = seen[held:].T @ (_softmax(seen[held:] @ weights) - target[held:]) / (len(sample) - held)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        if step % 10 == 0:
            odds = seen[:held] @ weights
            for scale in (1, 0.8, 0.6, 0.45, 0.3, 0.2):
                surprise = -(around[:held] * np.log(_softmax(scale * odds) + 1e-12)).sum()
                if surprise < least:
                    least, best = surprise, scale * weights
    return PartitionModel(best)


def _softmax(odds: np.ndarray) -> np.ndarray:
    chance = np.exp(odds - odds.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _usable(dimension: int) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (F.size("embedding") == dimension) & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)


def _counts(rows: DataFrame) -> dict[int, int]:
    """Rows of each part; there are few parts beside the rows."""
    return {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}


def file_under_parts(rows: DataFrame, parts: int = 32, max_sample: int = 8192, part_rows: int = 65536) -> tuple[PartitionTree, DataFrame, dict[int, int]]:
    """Cut ``rows(vec_id, embedding, ...)`` into parts; gives the cuts, the rows with their ``part``, and the parts' sizes.

    The table is cut into up to ``parts`` parts, and so is every part of more than
    ``part_rows`` rows, until there is none or those left hold too few different
    vectors to be told apart. Each cut is learnt in a task, from at most about
    ``max_sample`` rows of its part.
    """
    spark = rows.sparkSession
    filed = rows.withColumn("part", F.lit(0))
    sizes, tried, tree, following = _counts(filed), set(), PartitionTree([]), 1
    large = list(sizes)
    while large:
        tried.update(large)
        shares = spark.createDataFrame([(p, min(1.0, max_sample / sizes[p])) for p in large], "part int, share double")
        chance = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
        drawn = filed.join(F.broadcast(shares), "part").where(chance < F.col("share")).select("part", "embedding")

        def cut(sample: pd.DataFrame) -> pd.DataFrame:
            model = fit_partitions(np.stack(sample["embedding"]).astype(float), min(parts, len(sample) // 128))
            return pd.DataFrame({"part": sample["part"].iloc[:1], "weights": [model.weights.ravel()], "into": model.weights.shape[1]})

        new = []
        for r in drawn.groupBy("part").applyInPandas(cut, "part int, weights array<double>, into int").orderBy("part").collect():
            if r["into"] > 1:
                new.append((r["part"], PartitionModel(np.reshape(r["weights"], (-1, r["into"]))), following))
                following += r["into"]
        if not new:
            break
        tree.cuts += new
        shared = spark.sparkContext.broadcast(PartitionTree(new))

        def file(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(part=shared.value.likeliest(np.stack(batch["embedding"]).astype(float), batch["part"].to_numpy()))

        filed = filed.mapInPandas(file, filed.schema).checkpoint()
        sizes = _counts(filed)
        large = [p for p, n in sizes.items() if n > part_rows and p not in tried]
    return tree, filed, sizes


def parts_to_search(queries: DataFrame, tree: PartitionTree, sizes: dict[int, int], k: int, coverage: float) -> DataFrame:
    """Add ``parts``: the likeliest ones, until their chances reach ``coverage`` and they hold more than ``k`` vectors."""
    shared = queries.sparkSession.sparkContext.broadcast((tree, sizes))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, sizes = shared.value
        for batch in batches:
            chosen = []
            for low in range(0, len(batch), 256):
                numbers, chance = tree.chances(np.stack(batch["embedding"].iloc[low : low + 256]).astype(float))
                held = np.array([sizes.get(p, 0) for p in numbers])
                order = np.argsort(-chance, 1, kind="stable")
                covered = np.cumsum(np.take_along_axis(chance, order, 1), 1) >= coverage
                enough = covered & (np.cumsum(held[order], 1) > k)
                last = np.where(enough.any(1), enough.argmax(1), len(numbers) - 1)
                chosen += [numbers[row[: n + 1]][held[row[: n + 1]] > 0].astype(np.int32) for row, n in zip(order, last)]
            if chosen:
                yield batch.assign(parts=chosen)

    return queries.mapInPandas(choose, StructType([*queries.schema, StructField("parts", ArrayType(IntegerType()))]))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, parts: int = 32, coverage: float = 0.95, max_sample: int = 8192, part_rows: int = 65536) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row that ``is_query`` picks.

    Nearness is the inner product in double precision; ties go to the smaller
    vec_id, and a row is no neighbour of itself. Vectors that are null or zero,
    hold null or non-finite components, or differ in length from the most frequent
    length take no part. ``parts``, ``max_sample`` and ``part_rows`` say how the table
    is cut (see ``file_under_parts``); small tables get fewer parts, down to one, which
    makes the search exact. A query looks into its likeliest parts until their
    chances add up to ``coverage``, and into more if these hold no more than ``k``
    vectors. Clustered vectors need few parts; evenly spread ones, which have no
    neighbourhoods to learn, need most of them.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(_usable(lengths["n"] if lengths else 0))
    tree, filed, sizes = file_under_parts(rows, parts, max_sample, part_rows)
    queries = parts_to_search(filed.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding"), tree, sizes, k, coverage).checkpoint()
    queries = queries.select("query_id", "embedding", F.explode("parts").alias("part"))
    asked = _counts(queries)

    # A part's vectors and queries meet in cells of limited size; the table of cells has one row a part.
    cells = [(p, -(-n // VECTOR_BLOCK), -(-asked[p] // QUERY_BLOCK)) for p, n in sizes.items() if p in asked]
    cells = F.broadcast(spark.createDataFrame(cells, "part int, vector_blocks int, query_blocks int"))
    place = lambda name, count: F.pmod(F.xxhash64(name), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = filed.join(cells, "part").select("part", place("vec_id", "vector_blocks").alias("v"), every("query_blocks").alias("q"), "vec_id", "embedding")
    right = queries.join(cells, "part").select("part", every("vector_blocks").alias("v"), place("query_id", "query_blocks").alias("q"), "query_id", "embedding")

    def best(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(asking):
            vectors = vectors.sort_values("vec_id")
            ids, table = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(float)
            wanted = np.stack(asking["embedding"]).astype(float)
            for low in range(0, len(asking), 128):
                nearness = wanted[low : low + 128] @ table.T
                for row, query, vector in zip(nearness, asking["query_id"].iloc[low : low + 128], wanted[low : low + 128]):
                    row[ids == query] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    close = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else np.isfinite(row))
                    # Summed alike for every row, so equal vectors tie exactly.
                    score = (table[close] * vector).sum(1)
                    first = np.argsort(-score, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close[first]], "score": score[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cell = ["part", "v", "q"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
