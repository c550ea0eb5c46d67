"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

1. Each document's word-shingle set is reduced to a signature of ``symbols``
   b-bit MinHash values (b = 16). Two sets of Jaccard similarity J differ in
   about ``symbols * (1 - J)`` of them. Equal sets form one class, which goes
   on as a single representative, so exact copies cost nothing further.
2. The Hamming threshold T lies 5.5 standard deviations above the distance
   expected at the required similarity (chance of a miss: about one pair in a
   million at exactly that similarity, fewer above it).
3. Signatures within T of each other are found without comparing all of them:
   cut them into T // 2 + 1 chunks, and by the pigeonhole principle some chunk
   differs in at most one symbol. Allowed errors are enumerated by leaving out
   each symbol of a chunk in turn; every such rest is a bucket key.
4. Within a bucket, signatures are compared in numpy blocks, and only the
   documents with a partner within T go on. A pair counts in the first bucket
   it shares, so it is looked at once.
5. Those documents' texts meet once more per bucket, where the exact
   similarity of the full sets decides. A bucket reports one link per document
   at most, never its pairs.

A bucket with more than ``CELL`` members mostly holds one large cluster. There a
few members serve as pivots: every member is first compared with the pivot most
like it, and what this links is merged. Then the bucket's largest merged group is
not compared within itself any more, only with the members outside it, and a
bucket that holds one group is done. Members are dealt to blocks and pairs of
blocks meet, so no group in a task grows with the data. The work grows with the
square of the members outside the largest group, not with that of the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.llm.components import connected_components
from admitflow.llm.shingles import mix, shingle_sets

#: Most members of a block; a group in a task holds two blocks at most.
CELL = 512
#: Pivots of a large bucket, on average.
PIVOTS = 16
#: Signature pairs compared at once.
PAIRS = 1 << 17


def hamming_threshold(symbols: int, similarity: float) -> int:
    miss = 1 - similarity
    return min(symbols - 1, math.ceil(symbols * miss + 5.5 * math.sqrt(symbols * miss * similarity)))


def chunk_bounds(symbols: int, threshold: int) -> np.ndarray:
    """Ends of the chunks; with one error allowed each, threshold // 2 + 1 chunks lose no pair."""
    return np.linspace(0, symbols, min(threshold // 2 + 1, symbols // 2) + 1).astype(int)


def minhash(values: np.ndarray, counts: np.ndarray, symbols: int) -> np.ndarray:
    """A row of 16-bit MinHash values per set; sets lie end to end in ``values``. Empty sets give zeros."""
    factors = np.random.default_rng(symbols).integers(1, 1 << 63, (symbols, 2), dtype=np.uint64) | np.uint64(1)
    out = np.zeros((len(counts), symbols), np.uint16)
    full = np.flatnonzero(counts)
    ends = np.cumsum(counts[full])
    begin = 0
    while begin < len(full):
        low = ends[begin] - counts[full[begin]]
        end = max(begin + 1, int(np.searchsorted(ends, low + 16384)))
        block, starts = values[low : ends[end - 1]], ends[begin:end] - counts[full[begin:end]] - low
        for k, (times, plus) in enumerate(factors):
            least = np.minimum.reduceat(block * times + plus, starts)
            out[full[begin:end], k] = (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        begin = end
    return out


def _signatures(width: int, symbols: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for first, values, counts in shingle_sets(texts, width):
                signature = minhash(values, counts, symbols)
                spread = np.concatenate([[np.uint64(0)], np.cumsum(mix(values), dtype=np.uint64)])
                ends = np.cumsum(counts)
                sums = spread[ends] - spread[ends - counts]
                yield pd.DataFrame({
                    "doc_id": ids[first : first + len(counts)],
                    "n_shingles": counts,
                    "set_hash": sums.view(np.int64),
                    "signature": [row.tobytes() for row in signature],
                })

    return rows


def _bucket_keys(symbols: int, bounds: np.ndarray):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["doc_id"].to_numpy()
            signature = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, symbols).astype(np.uint64)
            for low, high in zip(bounds[:-1], bounds[1:]):
                for left_out in range(low, high):
                    key = np.full(len(ids), left_out + 1, np.uint64)
                    for k in range(low, high):
                        if k != left_out:
                            key = mix(key + signature[:, k] * np.uint64(0x9E3779B97F4A7C15))
                    # The lowest bits name the symbol left out, for the first-shared-bucket rule.
                    key = (key & ~np.uint64(0xFFF)) | np.uint64(left_out)
                    yield pd.DataFrame({"key": key.view(np.int64), "doc_id": ids})

    return rows


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of a partition sorted by ``columns``, many per frame; only the last one waits for more rows."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = np.logical_and.reduce([batch[c].to_numpy() == batch[c].iloc[-1] for c in columns])
        cut = int(np.argmax(last))
        if cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        rest = batch.iloc[cut:].reset_index(drop=True)
    if rest is not None:
        yield rest


def group_sizes(frame: pd.DataFrame, columns: list[str]) -> np.ndarray:
    new = np.ones(len(frame), bool)
    new[1:] = np.logical_or.reduce([frame[c].to_numpy()[1:] != frame[c].to_numpy()[:-1] for c in columns])
    return np.diff(np.append(np.flatnonzero(new), len(frame)))


CELL_COLUMNS = ["key", "low_block", "high_block"]


def _active(symbols: int, threshold: int, bounds: np.ndarray):
    """Members of a bucket that have a partner within the threshold there, each pair in its first shared bucket."""
    chunk_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, CELL_COLUMNS):
            signature = np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, symbols)
            sizes = group_sizes(frame, CELL_COLUMNS)
            after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(frame)) - 1  # partners behind each row
            block, split = frame["block"].to_numpy(), (frame["low_block"] != frame["high_block"]).to_numpy()
            left_out = (frame["key"].to_numpy().view(np.uint64) & np.uint64(0xFFF)).astype(int)
            found, done, total = np.zeros(len(frame), bool), 0, np.concatenate([[0], np.cumsum(after)])
            while done < len(frame):
                upto = max(done + 1, int(np.searchsorted(total, total[done] + PAIRS, "right")) - 1)
                a = np.repeat(np.arange(done, upto), after[done:upto])
                b = a + 1 + np.arange(len(a)) - np.repeat(total[done:upto] - total[done], after[done:upto])
                done = upto
                if split.any():
                    across = ~split[a] | (block[a] != block[b])
                    a, b = a[across], b[across]
                if not len(a):
                    continue
                differ = signature[a] != signature[b]
                near = differ.sum(1, dtype=np.int32) <= threshold
                a, b, differ = a[near], b[near], differ[near]
                if not len(a):
                    continue
                errors = np.add.reduceat(differ, bounds[:-1], axis=1, dtype=np.int32)
                chunk = np.argmax(errors <= 1, axis=1)
                here = chunk == chunk_of[left_out[a]]
                exact = errors[np.arange(len(a)), chunk] == 0
                here &= np.where(exact, left_out[a] == bounds[chunk], differ[np.arange(len(a)), left_out[a]])
                found[a[here]] = found[b[here]] = True
            yield frame.loc[found, [*CELL_COLUMNS, "doc_id"]]

    return rows


def _nearest_pivots(symbols: int, threshold: int):
    """Each member's most similar pivot within the threshold; a pivot is paired with every pivot of smaller id."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, CELL_COLUMNS):
            signature = np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, symbols)
            ids, is_pivot, begin, out = frame["doc_id"].to_numpy(), frame["is_pivot"].to_numpy(bool), 0, []
            for size in group_sizes(frame, CELL_COLUMNS):
                own, chosen = slice(begin, begin + size), begin + np.flatnonzero(is_pivot[begin : begin + size])
                begin += size
                if not len(chosen):
                    continue
                differ = np.stack([(signature[own] != signature[p]).sum(1) for p in chosen], 1)
                near = (differ <= threshold) & (ids[chosen] != ids[own][:, None])
                near &= ~is_pivot[own][:, None] | (ids[chosen] < ids[own][:, None])
                best = np.where(near, differ, symbols + 1)
                near &= is_pivot[own][:, None] | (np.arange(len(chosen)) == best.argmin(1)[:, None])
                member, pivot = np.nonzero(near)
                out.append(pd.DataFrame({"doc_id": ids[own][member], "pivot": ids[chosen][pivot], "differ": differ[member, pivot], "is_pivot": is_pivot[own][member]}))
            if out:
                yield pd.concat(out)

    return rows


def overlaps(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, which lie end to end in ``values``."""
    shared, column, times = np.unique(values, return_inverse=True, return_counts=True)
    keep = times > 1
    rank = np.cumsum(keep) - 1
    owner, inside = np.repeat(np.arange(len(counts)), counts), keep[column]
    owner, column = owner[inside], rank[column[inside]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    result, width = np.zeros((len(counts), len(counts)), np.float32), 4096
    for low in range(0, int(keep.sum()), width):
        first, last = np.searchsorted(column, [low, low + width])
        table = np.zeros((len(counts), width), np.float32)
        table[owner[first:last], column[first:last] - low] = 1
        result += table @ table.T
    return result.astype(np.int64)


def _links(width: int, percent: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, CELL_COLUMNS):
            ids, texts = frame["doc_id"].to_numpy(), frame["text"].tolist()
            begin, out = 0, []
            for size in group_sizes(frame, CELL_COLUMNS):
                group = ids[begin : begin + size]
                parts = list(shingle_sets(texts[begin : begin + size], width))
                begin += size
                values, counts = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
                if size == 2:
                    common = counts.sum() - len(np.unique(values))
                    if 100 * common >= percent * (counts.sum() - common):
                        out.append(group)
                    continue
                common = overlaps(values, counts)
                linked = 100 * common >= percent * (counts[:, None] + counts[None, :] - common)
                label = np.arange(size)
                while True:  # smallest row reachable in the group
                    lower = np.where(linked, label[None, :], size).min(1)
                    lower = np.minimum(label, lower)
                    if (lower == label).all():
                        break
                    label = lower
                far = np.flatnonzero(label != np.arange(size))
                out += list(np.stack([group[label[far]], group[far]], 1))
            if out:
                yield pd.DataFrame(np.array(out), columns=["a", "b"])

    return rows


def _blocks(count: Column) -> Column:
    return F.ceil(count / CELL).cast("int")


def _with_pivots(large: DataFrame) -> DataFrame:
    """Members of large buckets in blocks; the pivots are in every block.

    They are the members with the smallest hashes, so the buckets of one cluster share them.
    """
    blocks = _blocks(F.col("members"))
    is_pivot = F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.lit(1 << 30)) * F.col("members") < PIVOTS << 30
    own = F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    placed = large.withColumn("is_pivot", is_pivot).withColumn("block", F.explode(F.when(F.col("is_pivot"), F.sequence(F.lit(0), blocks - 1)).otherwise(own)))
    return placed.select("key", F.col("block").alias("low_block"), F.col("block").alias("high_block"), "doc_id", "is_pivot")


def _pivot_cells(nearest: DataFrame) -> DataFrame:
    """Cells of a pivot and up to about ``CELL`` documents most like it over all buckets."""
    members = nearest.where("NOT is_pivot").groupBy("doc_id").agg(F.min_by("pivot", F.struct("differ", "pivot")).alias("pivot"))
    pairs = members.unionByName(nearest.where("is_pivot").select("doc_id", "pivot")).distinct().checkpoint()
    sizes = pairs.groupBy("pivot").agg(_blocks(F.count(F.lit(1))).alias("blocks"))
    placed = pairs.join(sizes, "pivot").select("pivot", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"), "doc_id")
    pivots = sizes.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("pivot").alias("doc_id"))
    return placed.unionByName(pivots).select(F.col("pivot").alias("key"), F.col("block").alias("low_block"), F.col("block").alias("high_block"), "doc_id")


def _open_cells(large: DataFrame, merged: DataFrame) -> DataFrame:
    """Pairs of blocks of large buckets whose members are not all merged; the largest group of a bucket never meets itself."""
    grouped = large.join(merged, "doc_id", "left").select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("group"))
    sizes = grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.max("n").alias("inside"), (F.sum("n") - F.max("n")).alias("outside"))
    outer, inner = _blocks(F.col("outside")), _blocks(F.col("inside"))
    hashed = F.xxhash64("doc_id")
    is_inner = F.col("group") == F.col("main")
    block = F.when(is_inner, outer + F.pmod(hashed, inner)).otherwise(F.pmod(hashed, outer)).cast("int")
    met = F.sequence(F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1)
    placed = grouped.join(sizes.where("outside > 0"), "key").select("key", "doc_id", block.alias("block"), F.explode(met).alias("other"))
    return placed.select("key", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"), "block", "doc_id")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, symbols: int = 48) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if 100 * intersection >= ``percent`` * union holds for
    their sets of ``width``-word shingles; a component is all that links reach.
    ``component_id`` is its smallest doc_id, and ``kept`` marks that document.
    Documents without a word, or with null text, are linked with nothing. Rows
    with a null doc_id are left out; columns other than doc_id and text are
    not read.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    schema = "doc_id long, n_shingles long, set_hash long, signature binary"
    signatures = texts.mapInPandas(_signatures(width, symbols), schema).checkpoint()

    filled = signatures.where("n_shingles > 0")
    classes = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"))
    classes = classes.select("set_hash", "n_shingles", "rep", "signature").checkpoint()
    threshold = hamming_threshold(symbols, percent / 100)
    bounds = chunk_bounds(symbols, threshold)
    rep_signatures = classes.select(F.col("rep").alias("doc_id"), "signature")
    keys = rep_signatures.mapInPandas(_bucket_keys(symbols, bounds), "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    members = keys.join(shared, "key").checkpoint()
    large = members.where(F.col("members") > CELL)

    def gathered(cells: DataFrame) -> DataFrame:
        return cells.repartition(*CELL_COLUMNS).sortWithinPartitions(*CELL_COLUMNS)

    def linked(cells: DataFrame) -> DataFrame:
        return gathered(cells.join(texts, "doc_id")).mapInPandas(_links(width, percent), "a long, b long")

    nearest = gathered(_with_pivots(large).join(rep_signatures, "doc_id")).mapInPandas(
        _nearest_pivots(symbols, threshold), "doc_id long, pivot long, differ int, is_pivot boolean"
    )
    merged = linked(_pivot_cells(nearest.checkpoint())).checkpoint()
    cells = members.where(F.col("members") <= CELL).select("key", *[F.lit(0).alias(c) for c in ("low_block", "high_block", "block")], "doc_id")
    cells = cells.unionByName(_open_cells(large, connected_components(merged)))
    cell_schema = "key long, low_block int, high_block int, doc_id long"
    active = gathered(cells.join(rep_signatures, "doc_id")).mapInPandas(_active(symbols, threshold, bounds), cell_schema).checkpoint()
    links = linked(active).unionByName(merged)

    components = connected_components(links).select(F.col("doc_id").alias("rep"), F.col("component_id").alias("found"))
    class_of = classes.select("set_hash", "n_shingles", "rep").join(components, "rep", "left")
    class_of = class_of.select("set_hash", "n_shingles", F.coalesce("found", "rep").alias("component_id"))
    named = signatures.select("doc_id", "n_shingles", "set_hash").join(class_of, ["set_hash", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that repeat another; the smallest doc_id of each group stays.

    Rows that share a doc_id are one document: they go together, and only if each
    of them repeats another document. Rows with a null doc_id stay.
    """
    verdicts = near_duplicate_groups(documents, width, percent).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return documents.join(verdicts.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
