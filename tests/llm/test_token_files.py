import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chartloom.llm import packing, token_files
from chartloom.llm.tokens import WordEncoder, read_tokenizer

TEXTS = [(5, "Hello hello wor'ld, it's 3.14…"), (3, None), (9, "a b " * 20_000), (4, ""), (None, "x"), (3, "Ünï ﬁ <|endoftext|> <|ENDOFTEXT|>\x1cz")]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(d, t, "x") for d, t in TEXTS], "doc_id long, text string, ids string")


@pytest.mark.parametrize("letter", ["H\u0331", "J\u030c", "T\u0308", "T\u0344", "W\u030a", "Y\u030a", "T\u031b\u0308"])
def test_capitals_with_separate_accents(letter):
    text = f"A {letter}ab x{letter}"
    [(_, ids, _)] = WordEncoder(read_tokenizer()).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(read_tokenizer()).encode(text, add_special_tokens=False).ids + [2]


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 200_001, dtype=np.uint32)
    assert (token_files.from_planes(*token_files.to_planes(ids)) == ids).all()
    assert len(token_files.from_planes(*token_files.to_planes(ids[:0]))) == 0


def test_token_files(spark, docs, expected, scratch):
    token_files.write_token_files(docs, f"{scratch}/t", read_tokenizer())
    got = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    order = sorted(zip(TEXTS, expected), key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[0][1] or ""))
    start = 0
    for row, (_, (doc_id, ids)) in zip(got, order, strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, docs, scratch):
    token_files.write_token_files(docs.limit(0), f"{scratch}/t", read_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0
    assert packing.pack_documents(docs.limit(0), f"{scratch}/p", read_tokenizer()).count() == 0


def check_sequences(pieces, expected):
    """Each id in one piece, no gaps, full windows but for powers of two."""
    texts = {}
    sequences = {}
    for p in pieces:
        texts.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], p["ids"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"] > 0
    for doc_id, ids in expected:
        assert np.frombuffer(b"".join(i for _, i in sorted(texts.pop((doc_id, len(ids))))), "<u4").tolist() == ids
    assert not texts
    for runs in sequences.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        assert at == 4096 or at < 4096 and at & (at - 1) == 0


def test_packing(spark, docs, expected, scratch):
    check_sequences(packing.pack_documents(docs.repartition(3), f"{scratch}/p", read_tokenizer()).collect(), expected)


def test_packing_many_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "MERGE_PARTITIONS", 3)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = [(i, "word " * (i * 37 % 900)) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(11)
    expected = [(d, tokenizer.encode(t, add_special_tokens=False).ids + [2]) for d, t in texts]
    check_sequences(packing.pack_documents(docs, f"{scratch}/p", read_tokenizer()).collect(), expected)
