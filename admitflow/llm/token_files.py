"""Token ids of a corpus in ORC files, in document order.

Ids are integer lists, which ORC run-length encodes; stripes can be read in
parallel, their row indexes hold the range of document ids, and Bloom filters
on ``doc_id`` let a lookup skip the stripes and row groups without it. Files
follow ascending doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitflow.llm.token_ids import TextEncoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
ROWS = "part int, doc_id long, start_in_part long, n_tokens int, ids array<int>"


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every document, close it with ``end_id`` and write the ids below ``path``, which must not exist.

    A null text counts as empty. Repeated doc_ids stay separate rows next to
    each other; rows with a null doc_id come first. Other columns are not read.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)  # a vocabulary file of fixed size
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = TextEncoder(shared.value), 0
        for batch in batches:
            for first in range(0, len(batch), 512):
                rows = batch.slice(first, 512)
                ids = [np.append(encoder.encode(x.as_py()), np.array(end_id, "<u4")) for x in rows.column(2)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view("<i4")))
                starts, sizes = pa.array(start + ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int32())
                start += int(ends[-1])
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), starts, sizes, lists], [x.split()[0] for x in ROWS.split(", ")])

    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    ordered.mapInArrow(encode, ROWS).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before this one."""
    rows = spark.read.schema(ROWS).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per part of the files, so a single task can add them up.
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("part", before.alias("before")))
    return rows.join(offsets, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
