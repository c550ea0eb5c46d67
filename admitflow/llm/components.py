"""Connected components of a graph given as a table of links.

Each round every node hooks onto its smallest neighbour, chains of hooks are
shortened by one jump, and the links are rewritten between the nodes hooked
onto. Nodes are compared by a hash of their id, so a long chain of ascending
ids shrinks as fast as any other graph and the number of rounds grows with the
logarithm of the largest component. Only the count of open links reaches the
driver. A node with very many neighbours is reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` for every id in ``links(a, b)``; the smallest id names the component.

    Loops, repeated links and both directions of one link are harmless; links
    with a null end are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    ids = links.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).where("a <> b").distinct().checkpoint()
    label = ids.distinct().select("doc_id", F.xxhash64("doc_id").alias("node")).checkpoint()
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hook = hook.select("node", F.least("node", "low").alias("low")).checkpoint()
        upper = hook.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        hook = hook.join(upper, "low").select("node", F.col("lower").alias("low")).checkpoint()
        label = label.join(hook, "node", "left").select("doc_id", F.coalesce("low", "node").alias("node")).checkpoint()
        ends = [hook.select(F.col("node").alias(c), F.col("low").alias(f"{c}_low")) for c in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").where("a_low <> b_low")
        links = links.select(F.least("a_low", "b_low").alias("a"), F.greatest("a_low", "b_low").alias("b")).distinct().checkpoint()
    names = label.groupBy("node").agg(F.min("doc_id").alias("component_id"))
    return label.join(names, "node").select("doc_id", "component_id")
