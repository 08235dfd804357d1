"""Token ids in files of byte planes.

Documents are range-partitioned and sorted by doc_id, encoded, and gathered in
records of whole documents.  A record's ids are cut into blocks of a fixed size;
each block is transposed into byte planes (all lowest bytes, all second bytes,
...) and each plane is compressed with zstandard.  Ids below 65,536 leave two
planes of zeros, which cost next to nothing.

A record is a row of a Parquet dataset, which any Hadoop file system holds:
shard and record (order), first_id (ids before it in the shard), doc_ids and
lengths (its documents), plane_bytes (the index: compressed size of each
plane, block by block) and planes (the data).

Defined cases: a null text is empty and has the end id alone; null doc_ids come
first; rows that repeat a doc_id are separate documents, ordered by text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.frames import documents, run_folder
from chartloom.llm.tokens import read_tokenizer, shared_encoder

BLOCK_IDS = 1 << 16
RECORD_IDS = 1 << 19
RECORDS = "shard long, record long, first_id long, doc_ids array<long>, lengths array<long>, plane_bytes array<long>, planes binary"


def to_planes(ids: np.ndarray, level: int = 3) -> tuple[list[int], bytes]:
    """Compressed byte planes of the ids, with the size of each."""
    packer = zstandard.ZstdCompressor(level=level)
    planes = [
        packer.compress(np.ascontiguousarray(plane))
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(plane_bytes: list[int], planes: bytes) -> np.ndarray:
    """The ids of compressed byte planes."""
    unpacker, blocks, at = zstandard.ZstdDecompressor(), [], 0
    for k in range(0, len(plane_bytes), 4):
        block = []
        for size in plane_bytes[k : k + 4]:
            block.append(np.frombuffer(unpacker.decompress(planes[at : at + size]), np.uint8))
            at += size
        blocks.append(np.ascontiguousarray(np.stack(block, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Write the ids of all documents (doc_id, text), in order of doc_id."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, parts = [], [], []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            sizes, planes = to_planes(ids)
            row = [shard, number, before, list(doc_ids), list(lengths), sizes, planes]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SCHEMA)], schema=_SCHEMA)

        for batch in batches:
            named = batch.column("doc_id").to_pylist()
            for first, ids, bounds in encoder.encode(batch.column("text")):
                doc_ids += named[first : first + len(bounds) - 1]
                lengths += np.diff(bounds).tolist()
                parts.append(ids)
                if sum(map(len, parts)) >= RECORD_IDS:
                    yield flush()
                    number, before = number + 1, before + sum(lengths)
                    doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(records, RECORDS).write.option("compression", "none").parquet(path)


_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("record", pa.int64()),
        ("first_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("plane_bytes", pa.list_(pa.int64())),
        ("planes", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian 32-bit integers."""
    files = spark.read.schema(RECORDS).parquet(path)
    # One row per shard, as many as there were write tasks.
    sizes = files.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("shard").sum("n").collect()
    base, total = {}, 0
    for shard, n in sorted(map(tuple, sizes)):
        base[shard], total = total, total + n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["plane_bytes"], row["planes"])
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + base[row["shard"]] + row["first_id"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe them."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, read_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
