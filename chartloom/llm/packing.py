"""Packing of tokenised documents into training sequences.

Each partition packs online with a fixed number of open windows: a document
goes to the window it fits best; when it fits none, its head fills the fullest
window, which is emitted, and its tail is placed again.  What a partition has
left over is joined to less than one window, and the leftovers of many
partitions are merged in rounds until less than one window remains.  That rest
is cut into sequences whose lengths are powers of two, so nothing is padded.

Defined cases: a null text is empty and has the end id alone; rows that repeat a
doc_id are packed as separate documents; no documents give no sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.tokens import read_tokenizer, shared_encoder

WINDOW = 4096
OPEN_WINDOWS = 8
MERGE_PARTITIONS = 64  # leftovers of so many partitions meet in one task
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
_NAMES = [c.split()[0] for c in PIECES.split(", ")]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]


class Packer:
    """Places token runs into windows; finished windows gather in `done`."""

    def __init__(self, first_sequence: int, windows: int = OPEN_WINDOWS, size: int = WINDOW):
        self.next_sequence, self.windows, self.size = first_sequence, windows, size
        self.open: list[tuple[int, list]] = []  # tokens used, pieces
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        """Place ids (4 bytes each) that begin at token `start` of their document."""
        at, n = 0, len(ids) // 4
        while n - at:
            left = n - at
            fits = [(self.size - used, k) for k, (used, _) in enumerate(self.open) if self.size - used >= left]
            if left >= self.size or not fits and len(self.open) < self.windows:
                used, pieces = 0, []
            else:
                used, pieces = self.open.pop(min(fits)[1] if fits else max(range(len(self.open)), key=lambda k: self.open[k][0]))
            taken = min(left, self.size - used)
            pieces.append((doc_id, start + at, taken, ids[4 * at : 4 * (at + taken)], doc_tokens))
            at += taken
            if used + taken == self.size:
                self.emit(pieces)
            else:
                self.open.append((used + taken, pieces))

    def emit(self, pieces: list, is_open: bool = False) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_sequence, offset, is_open))
            offset += piece[2]
        self.next_sequence += 1

    def join_leftovers(self) -> None:
        """Refill the open windows from one another; less than one window stays."""
        left, self.open, self.windows = self.open, [], 1
        for _, pieces in left:
            for doc_id, start, _, ids, doc_tokens in pieces:
                self.add(doc_id, start, ids, doc_tokens)

    def close(self, last: bool) -> None:
        """Hand over the rest for merging or, if it is the last, cut it at powers of two."""
        self.join_leftovers()
        pieces = [p for _, ps in self.open for p in ps]
        if not last:
            self.emit(pieces, True)
            return
        rest = sum(p[2] for p in pieces)
        while rest:
            self.size = 1 << (rest.bit_length() - 1)
            rest -= self.size
            self.open = []
            again, pieces = pieces, []
            free = self.size
            taken = []
            for doc_id, start, length, ids, doc_tokens in again:
                head = min(free, length)
                if head:
                    taken.append((doc_id, start, head, ids[: 4 * head], doc_tokens))
                if head < length:
                    pieces.append((doc_id, start + head, length - head, ids[4 * head :], doc_tokens))
                free -= head
            self.emit(taken)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * len(_NAMES)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _first_sequence(level: int) -> int:
    return (level << 56) + (TaskContext.get().partitionId() << 32)


def pack_documents(docs: DataFrame, path: str, tokenizer_json: str) -> DataFrame:
    """Pack documents (doc_id, text) and write the sequences under `path`.

    Returns the written pieces: doc_id, start, length, ids (little-endian 32-bit
    integers), doc_tokens, sequence_id and offset in the sequence."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer.value), Packer(_first_sequence(0))
        for batch in batches:
            named = batch.column("doc_id").to_pylist()
            for first, ids, bounds in encoder.encode(batch.column("text")):
                data, ends = memoryview(ids.tobytes()), bounds.tolist()
                for k, (a, b) in enumerate(zip(ends, ends[1:])):
                    packer.add(named[first + k], 0, data[4 * a : 4 * b].tobytes(), b - a)
                yield packer.batch()
        packer.close(last=False)
        yield packer.batch()

    def merge(level: int, last: bool):
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(_first_sequence(level), windows=1)
            for batch in batches:
                for row in batch.to_pylist():
                    packer.add(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
                yield packer.batch()
            packer.close(last)
            yield packer.batch()

        return merged

    def write(df: DataFrame, level: int) -> DataFrame:
        return stored(df, f"{path}/level-{level}", compression="zstd")

    level = 0
    written = write(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES), 0)
    finished = [written.where("not open")]
    while True:
        level += 1
        left = written.where("open")
        parts = left.select("sequence_id").distinct().count()
        if not parts:
            break
        groups = -(-parts // MERGE_PARTITIONS)
        gathered = left.repartition(groups, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        written = write(gathered.mapInArrow(merge(level, groups == 1), PIECES), level)
        finished.append(written.where("not open"))
    pieces = finished[0]
    for more in finished[1:]:
        pieces = pieces.union(more)
    return pieces.drop("open")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents and describe every piece of the written sequences."""
    pieces = pack_documents(documents(spark, tables_dir), run_folder(spark, "packing"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Training sequences of the documents, one row per piece."""
    return pack_documents(docs, run_folder(docs.sparkSession, "packing"), read_tokenizer())
