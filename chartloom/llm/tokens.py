"""Token ids of Arrow text columns by a public tokenizer file.

The tokenizer splits at white space before anything else, so a text's ids are
its words' ids one after another.  Words repeat: each worker encodes a word once
and puts texts together from the ids it knows."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chartloom.llm.words import NOT_SPACE, split_words

END_ID = 2
KNOWN_WORDS = 1_500_000  # words kept per worker; beyond it only those of the current slice stay
SLICE_BYTES = 1 << 20
#: Marks such as <|endoftext|> count in lower case only.  These accents join some small letters
#: but not their capitals (J\u030C), so lower-casing before the tokenizer composes gives other ids.
CASE_MATTERS = "<\\||[\u0308\u030A\u030C\u0331\u0344]"


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_json)


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose words end at white space."""

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = end_id
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # hashes, sorted
        self.starts = np.zeros(0, np.int64)  # into ids
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))])
        at = np.searchsorted(self.words, words)
        self.words = np.insert(self.words, at, words)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)

    def _places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the known words among these are, and which are unknown."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        unknown = self.words[at] != words if len(self.words) else np.ones(len(words), bool)
        return at, unknown

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of the column: its first row, the ids of its texts, each with
        the end id, and where each text's ids begin (one more than texts)."""
        keep_case = pc.any(pc.match_substring_regex(column, CASE_MATTERS)).as_py()
        for part in split_words(column, NOT_SPACE, not keep_case, SLICE_BYTES):
            distinct, first, word = np.unique(part.hashes(), return_index=True, return_inverse=True)
            at, unknown = self._places(distinct)
            if unknown.any():
                if len(self.words) > KNOWN_WORDS:
                    self._forget()
                    unknown[:] = True
                data = part.data.tobytes()
                new = first[unknown]
                self._learn(distinct[unknown], [data[a:b].decode() for a, b in zip(part.starts[new].tolist(), part.ends[new].tolist())])
                at, _ = self._places(distinct)
            at = at[word]
            lengths = self.lengths[at]
            ends = np.cumsum(lengths)
            take = np.arange(int(lengths.sum())) + np.repeat(self.starts[at] - ends + lengths, lengths)
            bounds = np.concatenate([[0], ends])[part.bounds]
            ids = np.insert(self.ids[take], bounds[1:], self.end)
            yield part.first_row, ids.astype("<u4", copy=False), bounds + np.arange(len(bounds))

