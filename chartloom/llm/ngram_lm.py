"""N-gram language model in memory-mapped Elias-Fano tries.

Tokens are lower-cased words and one end mark per text; a text's first token
follows an end mark, and no longer context reaches into another text.  The trie
has a level for each length of n-grams, three by default:

- words: sorted hashes (Elias-Fano) with their counts;
- successors of each n-gram of the level above: a monotone pointer (Elias-Fano)
  to word numbers, sorted within their context, each with its smoothed probability
  quantised to 16 bits, and its count where a longer level follows.

An n-gram is looked up by finding its context, reading the context's two pointers
and searching the successor between them.  With c for counts and m for the weight
of shorter contexts, the stored part is c(v w) / (c(v) + m), and
P(w | v) = c(v w) / (c(v) + m) + m / (c(v) + m) P(w | v without its first word), down
to the additive estimate of single words.  An unseen context leaves the shorter one.

Levels are cut into shards of some `SHARD_TOKENS` training tokens.  A shard whose
n-grams occur more often has its successors divided over several shards by the number
of the following word, so the successors of a very common word or phrase never meet in
one task.  Counting and scoring run on Spark; the files lie in one folder on shared
storage and every task maps them, so a worker's memory doesn't grow with the model.

Defined cases: a null or empty text is its end mark alone; a model without
training texts gives every token the same probability; a vocabulary may have
2**32 words; a document's own column with the name of a result gives way to it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.elias_fano import EliasFano, search
from chartloom.llm.frames import documents, run_folder
from chartloom.llm.shared_files import map_arrays, save_arrays
from chartloom.llm.words import NOT_SPACE, split_words

END = 0
HASH_BITS = 62
SHARD_TOKENS = 1 << 22  # training tokens for each shard
SLICE_BYTES = 4 << 20
PRIOR = 30.0  # m above
_STEP = 15 / 65535  # log10 probabilities from 0 to -15
_PLACE = (1 << 32) - 1  # bits of an address that say where in its shard
_COUNTS = 3  # place of the counts among a shard's arrays


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the column: first row, token hashes, and where each text begins."""
    for part in split_words(column, NOT_SPACE, True, SLICE_BYTES):
        words = np.maximum(part.hashes() >> np.uint64(64 - HASH_BITS), np.uint64(1))
        yield part.first_row, np.insert(words, part.bounds[1:], END), part.bounds + np.arange(len(part.bounds))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts, as compressed byte planes of the differences."""
    columns = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T, counts.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate(columns).tobytes())


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(16, -1)
    keys, counts = (np.ascontiguousarray(planes[k : k + 8].T) for k in (0, 8))
    return np.cumsum(keys.view("<u8").ravel(), dtype=np.uint64), counts.view("<i8").ravel()


def _parts(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
    """Places and values of each shard's rows, without those of shard -1."""
    # Small integers are sorted in linear time.
    order = np.argsort(shard.astype(np.int16 if shard.max(initial=0) < 1 << 15 else np.int64), kind="stable")
    shard = shard[order]
    starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
    for a, b in zip(starts, [*starts[1:], len(shard)]):
        if shard[a] >= 0:
            yield int(shard[a]), order[a:b], tuple(c[order[a:b]] for c in columns)


def _counted(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[pa.RecordBatch]:
    """Counts of a task's keys, in one packed row for each shard and some millions of
    tokens.  `keys_of` gives shards and keys of a slice's tokens."""
    held: dict[int, tuple[list, list]] = {}
    n_held = 0

    def rows() -> pa.RecordBatch:
        packed = [_pack(*_summed(*found)) for found in held.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array(packed, pa.binary())], ["shard", "counts"])

    for batch in batches:
        for _, found, _ in tokens(batch.column("text")):
            for shard, _, (keys,) in _parts(*keys_of(found)):
                keys, counts = np.unique(keys, return_counts=True)
                into = held.setdefault(shard, ([], []))
                into[0].append(keys)
                into[1].append(counts)
                n_held += len(keys)
            if n_held > 2 * SHARD_TOKENS:
                yield rows()
                held, n_held = {}, 0
    yield rows()


@dataclass(frozen=True)
class NgramModel:
    """A trie's folder and totals.

    `first` numbers each shard's first word.  An n-gram's address is its shard, then
    32 bits for its place there.  `splits` has three arrays for each longer level: by
    shard of the level above the first shard of its successors, and how many low bits of
    a word's number choose among them; by shard of the level itself its n-grams."""

    folder: str
    shard_bits: int
    first: tuple[int, ...]
    total: int  # training tokens
    distinct: int
    splits: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...] = ()

    def shard_of(self, words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(HASH_BITS - self.shard_bits)).astype(np.int64)

    def addresses(self, words: np.ndarray) -> np.ndarray:
        """Addresses of word hashes, -1 where training had none."""
        out = np.full(len(words), -1)
        for shard, at, (part,) in _parts(self.shard_of(words), words) if self.total else ():
            if self._size(shard):
                found = _words(self, shard).find(part)
                out[at] = np.where(found >= 0, shard << 32 | found, -1)
        return out

    def _size(self, shard: int) -> int:
        return [*self.first, self.distinct][shard + 1] - self.first[shard]

    def numbers(self, addresses: np.ndarray) -> np.ndarray:
        """Numbers of words by address; -1 stays."""
        first = np.array([*self.first, 0])
        return np.where(addresses >= 0, first[addresses >> 32] + (addresses & _PLACE), -1)

    def counts(self, level: int, addresses: np.ndarray) -> np.ndarray:
        """How often training had the n-grams of a level; 0 for -1."""
        out = np.zeros(len(addresses), np.int64)
        for shard, at, (part,) in _parts(addresses >> 32, addresses):
            out[at] = _level(self.folder, f"{level}-{shard}")[_COUNTS][part & _PLACE]
        return out

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def successor_shards(self, level: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Shards that hold these successors of a level, -1 for unknown contexts or words."""
        start, bits, _ = self.splits[level - 2]
        above = np.maximum(contexts >> 32, 0)
        return np.where((contexts >= 0) & (words >= 0), start[above] + (words & ((1 << bits[above]) - 1)), -1)

    def successors(self, level: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Addresses of word numbers after contexts of the level above, -1 where training
        had none, and the stored part of their probability."""
        out, chance = np.full(len(contexts), -1), np.zeros(len(contexts))
        for shard, at, (context, word) in _parts(self.successor_shards(level, contexts, words), contexts & _PLACE, words):
            if not self.splits[level - 2][2][shard]:
                continue
            meta, low, high, _, ones, following, quantised = _level(self.folder, f"{level}-{shard}")
            pointer = _sequence([meta, low, high, ones])
            keys, which = np.unique(context << 32 | word, return_inverse=True)
            context, word = keys >> 32, keys & _PLACE
            new = np.append(True, context[1:] != context[:-1])
            own, of = context[new], np.cumsum(new) - 1
            low, high = (p.astype(np.int64)[of] for p in pointer.get_pairs(own))
            found = search(following.take, word.astype(np.uint32), low, high)
            stored = np.where(found >= 0, 10 ** (quantised[found] * -_STEP), 0) if len(quantised) else 0 * found
            out[at] = np.where(found >= 0, shard << 32 | found, -1)[which]
            chance[at] = stored[which]
        return out, chance

    def chances(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For tokens of whole texts: training counts, probability of each token alone, and
        by the model."""
        distinct, which = np.unique(found, return_inverse=True)
        known = self.addresses(distinct)
        counts = self.counts(1, known)[which]
        alone = chance = self.unigram(counts)
        address, word, times = known[which], self.numbers(known)[which], counts
        for level in range(2, len(self.splits) + 2):
            context, before = _contexts(level, found, address), np.roll(times, 1)
            address, own = self.successors(level, context, word)
            chance = np.where(context >= 0, own + PRIOR / (before + PRIOR) * chance, chance)
            if level <= len(self.splits):
                times = self.counts(level, address)
        return counts, alone, chance


def _contexts(level: int, found: np.ndarray, address: np.ndarray) -> np.ndarray:
    """What stands before each token, given the n-grams that end at each.  The last token
    is an end mark, as every text's is, so it may stand before the first."""
    before = np.roll(address, 1)
    return before if level == 2 else np.where(np.roll(found, 1) == END, -1, before)


@lru_cache(maxsize=4096)
def _level(folder: str, name: str) -> list[np.ndarray]:
    return [np.asarray(a) for a in map_arrays(folder, name)]


def _sequence(arrays: list[np.ndarray]) -> EliasFano:
    n, low_bits = arrays[0].tolist()
    return EliasFano(n, low_bits, [np.asarray(a) for a in arrays[1:]])


def _words(model: NgramModel, shard: int) -> EliasFano:
    meta, low, high, _, ones = _level(model.folder, f"1-{shard}")
    return _sequence([meta, low, high, ones])


def _meta(sequence: EliasFano) -> np.ndarray:
    return np.array([sequence.n, sequence.low_bits])


def train(texts: DataFrame, folder: str, order: int = 3) -> NgramModel:
    """Count the n-grams of all texts (column text), up to `order` tokens long, and write
    the trie's levels under `folder`."""
    texts = texts.select("text")
    # Shards are sized by the characters, of which a token has some six.
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    bits = max(int(chars // 6 // SHARD_TOKENS).bit_length(), 0)
    largest = (1 << HASH_BITS) - 1
    empty = NgramModel(folder, bits, (), 0, 0)

    def write_words(group: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(*map(list, zip(*map(_unpack, group["counts"]))))
        sequence, shard = EliasFano.build(words, largest), int(group["shard"].iloc[0])
        save_arrays(folder, f"1-{shard}", [_meta(sequence), sequence.low, sequence.high, counts, sequence.ones])
        return pd.DataFrame({"shard": [shard], "ngrams": [len(words)], "tokens": [int(counts.sum())]})

    parts = texts.mapInArrow(lambda b: _counted(b, lambda t: (empty.shard_of(t), t)), "shard long, counts binary")
    sizes, tokens_of = _sizes(parts.groupBy("shard").applyInPandas(write_words, _SIZES), 1 << bits)
    if not sizes.any():
        return empty
    model = NgramModel(folder, bits, tuple(np.cumsum([0, *sizes[:-1]]).tolist()), int(tokens_of.sum()), int(sizes.sum()))
    for level in range(2, order + 1):
        model, sizes, tokens_of = _with_level(texts, model, sizes, tokens_of, level == order)
    return model


_SIZES = "shard long, ngrams long, tokens long"


def _sizes(written: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams and tokens of each shard, of which there is one row."""
    ngrams, tokens_of = np.zeros(shards, np.int64), np.zeros(shards, np.int64)
    for row in written.collect():
        ngrams[row["shard"]], tokens_of[row["shard"]] = row["ngrams"], row["tokens"]
    return ngrams, tokens_of


def _with_level(texts: DataFrame, model: NgramModel, above: np.ndarray, tokens_above: np.ndarray, last: bool) -> tuple[NgramModel, np.ndarray, np.ndarray]:
    """The model with one more level, given the n-grams and tokens in each shard of its
    last one; and those of the new level."""
    level, folder = len(model.splits) + 2, model.folder
    split_bits = np.array([int((t - 1) // SHARD_TOKENS).bit_length() if t else 0 for t in tokens_above.tolist()])
    start = np.cumsum(1 << split_bits) - (1 << split_bits)
    shards = int((1 << split_bits).sum())
    grown = replace(model, splits=(*model.splits, (start, split_bits, np.zeros(shards, np.int64))))

    def keys_of(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard of each n-gram, and the context's place in its own with the word's number."""
        distinct, which = np.unique(found, return_inverse=True)
        address = model.addresses(distinct)
        word, address = model.numbers(address)[which], address[which]
        for n in range(2, level):
            address, _ = model.successors(n, _contexts(n, found, address), word)
        context = _contexts(level, found, address)
        return grown.successor_shards(level, context, word), (context & _PLACE).astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)

    def write(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(*map(list, zip(*map(_unpack, group["counts"]))))
        shard = int(group["shard"].iloc[0])
        parent = int(np.searchsorted(start, shard, "right")) - 1
        context, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(_PLACE)).astype(np.uint32)
        pointers = EliasFano.build(np.searchsorted(context, np.arange(above[parent] + 1)), len(keys))
        chance = counts / (_level(folder, f"{level - 1}-{parent}")[_COUNTS][context] + PRIOR)
        quantised = np.clip(np.round(-np.log10(chance) / _STEP), 0, 65535).astype(np.uint16)
        kept = counts[:0] if last else counts
        save_arrays(folder, f"{level}-{shard}", [_meta(pointers), pointers.low, pointers.high, kept, pointers.ones, word, quantised])
        return pd.DataFrame({"shard": [shard], "ngrams": [len(keys)], "tokens": [int(counts.sum())]})

    parts = texts.mapInArrow(lambda b: _counted(b, keys_of), "shard long, counts binary")
    sizes, tokens_of = _sizes(parts.groupBy("shard").applyInPandas(write, _SIZES), shards)
    return replace(model, splits=(*model.splits, (start, split_bits, sizes))), sizes, tokens_of


_RESULTS = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """The documents' columns but text, with n_tokens, n_known (tokens that training
    had), base_score (log10 by single words alone) and score (log10 by the model)."""
    kept = [f for f in docs.schema if f.name.lower() not in ("text", *_RESULTS)]
    names = [f.name for f in kept] + list(_RESULTS)
    types = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} {kind}" for name, kind in _RESULTS.items()])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, bounds in tokens(batch.column("text")):
                counts, alone, chance = model.chances(found)
                start = bounds[:-1]
                sums = [np.diff(bounds), np.add.reduceat((counts > 0).astype(np.int64), start)]
                sums += [np.add.reduceat(np.log10(alone), start), np.add.reduceat(np.log10(chance), start)]
                columns = [batch.column(f.name).slice(row, len(start)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], names)

    return docs.select("text", *[f"`{f.name}`" for f in kept]).mapInArrow(scored, types)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 1, F.lit(False))
    model = train(docs.where(~held_out), run_folder(spark, "ngram-model"))
    found = score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
