"""Hard negatives for contrastive training, found with cover trees.

A hard negative scores close to a positive but bears another label. Scores are
inner products, which are no distance. One more component therefore gives all
candidates of a tree the same length: now a small distance to a node's centre also
means a similar angle to any query.

A cover tree halves its covering radius from level to level. The radius bounds from
above and below what any vector under a node can score. The search goes down best
bound first, leaves out nodes that lie outside the wanted range of scores, and
stops when no node can still beat what it has. Scores are exact integers.

Trees hold a limited number of vectors each and are built once. Anchors meet them in
blocks, every block returns its few best rows, and these are ranked once more.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir

#: Vectors of a tree, and anchors that meet it at once.
TREE, ANCHORS = 4096, 512
#: With fewer trees than this, copies of a tree share its anchors, so that all cores have work.
CELLS = 256
#: Vectors too few to be worth a level of their own.
FEW = 16
#: Every whole number below this is exact as a double.
EXACT = 2**53


class CoverTree:
    """Node k's centre is row ``centre[k]``; its children are ``first[k]`` up to ``last[k]``, all under it within ``radius[k]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        lengths = (vectors.astype(float) ** 2).sum(1)
        self.exact = lengths.max() < EXACT
        self.norm = float(np.sqrt(lengths.max()))
        level = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
        near = level @ level.T
        apart = lambda row, others: np.sqrt(np.maximum(2 * (lengths.max() - near[row, others]), 0))
        centre, first, last, radius = [0], [0], [0], [0.0]
        waiting = [(0, np.arange(1, len(ids)), np.inf)]
        while waiting:
            node, rest, cover = waiting.pop()
            distance = apart(centre[node], rest)
            radius[node] = float(distance.max(initial=0))
            cover = min(cover, radius[node]) / 2
            first[node] = len(centre)
            if len(rest) <= FEW or cover <= 1e-6 * self.norm:
                groups = [(row, rest[:0]) for row in rest]
            else:
                groups = []
                while len(rest):
                    inside = apart(rest[0], rest) <= cover
                    inside[0] = True
                    groups.append((rest[0], rest[inside][1:]))
                    rest = rest[~inside]
            for row, below in groups:
                if len(below):
                    waiting.append((len(centre), below, cover))
                centre.append(row)
                first.append(0), last.append(0), radius.append(0.0)
            last[node] = len(centre)
        self.first, self.last, self.radius = np.array(first), np.array(last), np.array(radius)
        # In node order, so that children lie side by side.
        self.ids, self.vectors, self.labels = ids[centre], vectors[centre], labels[centre]

    def asked(self, anchor: np.ndarray) -> "Descent":
        return Descent(self, anchor)


class Descent:
    """Searches for one anchor, which share the scores of the nodes they open."""

    def __init__(self, tree: CoverTree, anchor: np.ndarray):
        self.tree, self.opened = tree, {}
        self.length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        self.kind = float if tree.exact and self.length**2 < EXACT else np.int64
        self.anchor = anchor.astype(self.kind)

    def open(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores of the nodes ``low`` to ``high``; which have nodes below, and what those can score at least and at most."""
        if low not in self.opened:
            tree = self.tree
            scores = (tree.vectors[low:high].astype(self.kind) @ self.anchor).astype(np.int64)
            inner = low + np.flatnonzero(tree.last[low:high])
            reach = self.length * tree.norm
            if reach:
                angle = np.arccos(np.clip(scores[inner - low] / reach, -1, 1))
                wide = 2 * np.arcsin(np.clip(tree.radius[inner] / (2 * tree.norm), 0, 1)) + 1e-6
                least, most = reach * np.cos(np.minimum(angle + wide, np.pi)), reach * np.cos(np.maximum(angle - wide, 0))
            else:
                least = most = np.zeros(len(inner))
            slack = 1 + 1e-9 * reach
            self.opened[low] = scores, inner, least - slack, most + slack
        return self.opened[low]

    def best(self, k: int, allowed: np.ndarray, low: int | None = None, high: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` allowed nodes scoring from ``low`` to ``high``; ties go to the smaller id."""
        tree = self.tree
        ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = [(-np.inf, 0, 1)]
        while waiting:
            most, start, end = heapq.heappop(waiting)
            if len(found) == k and -most < found[-1]:
                break
            scores, inner, least, most = self.open(start, end)
            fits = allowed[start:end].copy()
            if low is not None:
                fits &= (scores >= low) & (scores <= high)
            if len(found) == k:
                fits &= scores >= found[-1]
            if fits.any():
                ids, found = np.append(ids, tree.ids[start:end][fits]), np.append(found, scores[fits])
                order = np.lexsort((ids, -found))[:k]
                ids, found = ids[order], found[order]
            useful = np.ones(len(inner), bool) if low is None else (most >= low) & (least <= high)
            if len(found) == k:
                useful &= most >= found[-1]
            for node, bound in zip(inner[useful], most[useful]):
                heapq.heappush(waiting, (-float(bound), int(tree.first[node]), int(tree.last[node])))
        return ids, found


def _vectors(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.int64)


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector, label``: components as whole numbers, floor(``scale`` * x), of the rows that can take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (lengths["n"] if lengths else 0))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.floor(x * scale).cast("double") ** 2)
    whole = rows.where(squares < 2.0**62).select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("vector"), "label")
    return whole.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` picks by vec_id.

    A score is the inner product with the anchor, after every component became
    floor(``scale`` * x). An anchor's positives are the ``positives`` best other rows
    of its label. For each, the best ``negatives`` rows of other labels are returned
    whose score lies between ``least_percent`` and ``most_percent`` of the positive's.
    Ties go to the smaller vec_id.

    Rows with a null id, label or vector, with null or non-finite components, without
    the most frequent number of components, or too long for 64-bit scores take no
    part. Of rows that share an id, one counts. An empty table gives no rows, and so
    does an anchor without positives or without negatives in range. Other columns are
    not read.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = whole_vectors(embeddings, scale).checkpoint()
    trees_needed = max(1, -(-rows.count() // TREE))

    def plant(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        tree = CoverTree(frame["vec_id"].to_numpy(), _vectors(frame["vector"]), frame["label"].to_numpy())
        return pd.DataFrame({"tree": [int(frame["tree"].iloc[0])], "content": [pickle.dumps(tree)]})

    planted = rows.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees_needed)).cast("int"))
    trees = planted.groupBy("tree").applyInPandas(plant, "tree int, content binary").checkpoint()

    def meet(anchors: DataFrame, search, schema: str) -> DataFrame:
        """Every block of anchors with every tree."""
        blocks = max(1, -(-anchors.count() // ANCHORS))
        block = F.pmod(F.xxhash64("anchor_id", F.lit("block")), F.lit(blocks)).alias("block")
        shares = min(blocks, -(-CELLS // trees_needed))
        cells = min(shares * trees_needed, 2000)
        gathered = anchors.groupBy(block).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))  # of limited size
        asking = gathered.select(F.explode(F.sequence(F.lit(0), F.lit(trees_needed - 1))).alias("tree"), (F.col("block") % shares).cast("int").alias("share"), "anchors")
        copies = trees.select("tree", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "content")
        # Spark can't foresee how many rows the explosions give, and would broadcast either side through the driver.
        pairs = asking.repartition(cells, "tree", "share").join(copies.repartition(cells, "tree", "share").hint("merge"), ["tree", "share"])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for content, asking in zip(batch["content"], batch["anchors"]):
                    tree = pickle.loads(content)
                    found = [row for anchor in asking for row in search(tree, anchor)]
                    if found:
                        yield pd.DataFrame(found, columns=[x.split()[0] for x in schema.split(", ")])

        return pairs.select("content", "anchors").mapInPandas(run, schema)

    def alike(tree: CoverTree, anchor: dict) -> Iterator[tuple]:
        allowed = (tree.labels == anchor["label"]) & (tree.ids != anchor["anchor_id"])
        for found, score in zip(*tree.asked(np.array(anchor["vector"])).best(positives, allowed)):
            yield anchor["anchor_id"], int(found), int(score)

    def unlike(tree: CoverTree, anchor: dict) -> Iterator[tuple]:
        allowed, descent = tree.labels != anchor["label"], tree.asked(np.array(anchor["vector"]))
        for positive in anchor["positives"]:
            score = int(positive["positive_score"])
            low, high = -(-least_percent * score // 100), most_percent * score // 100
            if low <= high:
                for found, negative_score in zip(*descent.best(negatives, allowed, low, high)):
                    yield anchor["anchor_id"], int(positive["positive_id"]), score, int(found), int(negative_score)

    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "vector", "label")
    close = meet(anchors, alike, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = close.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    close = close.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(close, "anchor_id").checkpoint(), unlike, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
