"""Token ids of a corpus in compressed files, in key order.

A file row is a chunk of whole texts. Its ids are cut into blocks of fixed size. Each block is transposed into
planes: one for each byte of an id, or one for each bit. Like bytes or bits then lie together, and Zstandard
compresses each plane on its own. The chunk's index lists the compressed size of every plane, so a reader can go
straight to any block. Chunks are rows of Parquet files: Spark commits them, and any store that Spark reaches can
hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
LEVEL = 3

CHUNKS = "shard int, first_id long, n_ids long, keys array<long>, lengths array<long>, plane_bits int, plane_sizes array<int>, planes binary"


def split_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of a block, lowest first: 4 byte planes (``bits`` 8) or 32 bit planes (``bits`` 1)."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [octets[:, k].tobytes() for k in range(4)]
    each = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(each[:, k]).tobytes() for k in range(32)]


def join_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ``n`` ids of a block; undoes :func:`split_planes`. An empty plane holds zeros."""
    wide = np.zeros((n, 32 // bits), np.uint8)
    for k, plane in enumerate(planes):
        if plane:
            found = np.frombuffer(plane, np.uint8)
            wide[:, k] = found if bits == 8 else np.unpackbits(found, count=n)
    octets = wide if bits == 8 else np.packbits(wide, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


def pack_ids(ids: np.ndarray, bits: int) -> tuple[list[int], bytes]:
    """Compress ids block by block: the index of plane sizes, and the planes. Planes of zeros take no bytes."""
    press = zstandard.ZstdCompressor(level=LEVEL)
    planes = [
        press.compress(plane) if any(plane) else b""
        for start in range(0, len(ids), BLOCK_IDS)
        for plane in split_planes(ids[start : start + BLOCK_IDS], bits)
    ]
    return [len(p) for p in planes], b"".join(planes)


def unpack_ids(sizes: list[int], data: bytes, n: int, bits: int) -> np.ndarray:
    """The ids of a chunk; undoes :func:`pack_ids`."""
    expand, each, ends = zstandard.ZstdDecompressor(), 32 // bits, np.cumsum([0, *sizes])
    planes = [expand.decompress(data[a:b]) if b > a else b"" for a, b in zip(ends[:-1], ends[1:], strict=True)]
    blocks = [
        join_planes(planes[k * each : (k + 1) * each], min(BLOCK_IDS, n - k * BLOCK_IDS), bits) for k in range(-(-n // BLOCK_IDS))
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(df: DataFrame, path: str, ids: str = "ids", key: str = "doc_id", plane_bits: int = 8) -> None:
    """Write the texts' ids to new files at ``path``, one shard for each partition of ``df``.

    ``df`` is expected in key order over its partitions, as ``repartitionByRange`` and a sort within partitions
    leave it. Null ids count as none. Repeated keys stay separate texts; a null key stays null.
    """
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(ids).alias("ids"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        keys, texts, n = [], [], 0

        def chunk() -> pa.RecordBatch:
            sizes, planes = pack_ids(np.frombuffer(b"".join(texts), "<u4"), plane_bits)
            row = {"shard": shard, "first_id": first, "n_ids": n, "keys": keys, "lengths": [len(t) // 4 for t in texts]}
            return pa.RecordBatch.from_pylist([row | {"plane_bits": plane_bits, "plane_sizes": sizes, "planes": planes}], schema=layout)

        layout = pa.schema(
            [("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
            + [("plane_bits", pa.int32()), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())]
        )
        for batch in batches:
            for key_, value in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
                texts.append(value.as_py() or b"")
                keys.append(key_)
                n += len(texts[-1]) // 4
                if n >= CHUNK_IDS:
                    yield chunk()
                    keys, texts, first, n = [], [], first + n, 0
        if keys:
            yield chunk()

    # Planes are compressed already.
    rows.mapInArrow(write, CHUNKS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every text in the files: its key, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids`` (32-bit, binary)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    # One row for each shard: where its first id stands in the corpus.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack_ids(row["plane_sizes"], row["planes"], row["n_ids"], row["plane_bits"])
                ends = np.cumsum([0, *row["lengths"]])
                texts = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = [[row["shard"]] * len(texts), row["keys"], ends[:-1] + row["first_id"], row["lengths"], texts]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", "key", "start", "n_tokens", "ids"])

    texts = chunks.mapInArrow(read, "shard int, key long, start long, n_tokens long, ids binary")
    return texts.join(F.broadcast(shards), "shard").select(F.col("key").alias(key), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
