"""Texts to token ids inside Spark tasks, for byte-level BPE tokenizers."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np

#: Words of more bytes than this are not looked up; their texts go to the tokenizer whole.
LONGEST_WORD = 128
#: Bytes of text that are looked up together.
CHUNK_BYTES = 2 << 20


def default_tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text, read where the job starts and sent to its tasks."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """The worker process's own encoder, kept from task to task with the words it knows."""
    return Encoder(tokenizer_json)


class Encoder:
    """Encodes texts as a ``tokenizers`` byte-level BPE file would, but each distinct word only once.

    Such tokenizers start a new pre-token at every space or line break that has no other
    white space beside it, and never merge across pre-tokens, so a text may be cut there
    and its words encoded apart. Words are found again by a 64-bit tabulation hash of
    their bytes. Texts with runs of white space, with other white space or with very
    long words go to the tokenizer whole. Strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, cache_ids: int = 8_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._table = np.random.default_rng(7).integers(1, 2**63, (LONGEST_WORD, 256), np.uint64).ravel()
        self._cache_ids = cache_ids
        self._forget()

    def _forget(self) -> None:
        self._keys, self._at, self._n = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._pool = np.empty(0, "<u4")

    def encode_apart(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, by the tokenizer itself."""
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text its ids, as unsigned 32-bit integers; none for null."""
        chunk, size = [], 0
        for text in texts:
            raw = (text or "").encode()
            chunk.append(raw)
            size += len(raw)
            if size >= CHUNK_BYTES:
                yield from self._encode_chunk(chunk)
                chunk, size = [], 0
        yield from self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        ends = np.cumsum([len(x) + 1 for x in texts], dtype=np.int64)
        if not len(ends):
            return []
        # Each text ends in a line break of its own, which is left out again below.
        b = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        white = (b == 32) | (b == 10)
        last = np.zeros(len(b), bool)
        last[ends - 1] = True
        first = np.zeros(len(b), bool)
        first[0] = True
        first[1:] = white[1:] | (b[:-1] == 10)
        at = np.flatnonzero(first)
        n = np.diff(np.append(at, len(b)))
        odd = np.flatnonzero(white[1:] & white[:-1] & ~last[1:] & ~last[:-1] | _other_white(b)[:-1])
        whole = np.zeros(len(texts), bool)
        whole[np.searchsorted(ends, np.concatenate([odd, at[n > LONGEST_WORD]]), "right")] = True

        place = np.arange(len(b)) - np.repeat(at, n)
        np.minimum(place, LONGEST_WORD - 1, out=place)
        place *= 256
        place += b
        keys = np.add.reduceat(self._table[place], at)
        del place
        of = np.searchsorted(ends, at, "right")
        wanted = ~last[at] & ~whole[of]
        keys, of, at, n = keys[wanted], of[wanted], at[wanted], n[wanted]
        slot = self._slots(keys, at, n, b)
        counts = self._n[slot]
        ids = self._pool[np.repeat(self._at[slot] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        upto = np.append(0, np.cumsum(np.bincount(of, counts, len(texts)).astype(np.int64)))
        out = [ids[i:j] for i, j in zip(upto[:-1].tolist(), upto[1:].tolist())]
        alone = np.flatnonzero(whole).tolist()
        for k, own in zip(alone, self.encode_apart([texts[k].decode() for k in alone])):
            out[k] = own
        return out

    def _slots(self, keys: np.ndarray, at: np.ndarray, n: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where the cache holds each word; new words are encoded and added."""
        distinct, example, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._pool) > self._cache_ids:
            self._forget()
        new = np.ones(len(distinct), bool)
        if len(self._keys):
            found = np.minimum(np.searchsorted(self._keys, distinct), len(self._keys) - 1)
            new = self._keys[found] != distinct
        if new.any():
            where = example[new]
            raw = b.tobytes()
            words = [raw[i:j].decode() for i, j in zip(at[where].tolist(), (at[where] + n[where]).tolist())]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            # Both lists are sorted, so the new words are put in between the known ones.
            place = np.searchsorted(self._keys, distinct[new])
            self._at = np.insert(self._at, place, len(self._pool) + np.cumsum(counts) - counts)
            self._n = np.insert(self._n, place, counts)
            self._keys = np.insert(self._keys, place, distinct[new])
            self._pool = np.append(self._pool, np.fromiter(chain.from_iterable(ids), "<u4", counts.sum()))
        return np.searchsorted(self._keys, distinct)[back]


def _other_white(b: np.ndarray) -> np.ndarray:
    """Where white space other than a space or line break may start, in UTF-8 bytes."""
    found = (b < 32) & (b != 10)
    for lead, seconds in ((0xC2, (0x85, 0xA0)), (0xE1, (0x9A,)), (0xE3, (0x80,))):
        at = np.flatnonzero(b[:-1] == lead)
        found[at[np.isin(b[at + 1], seconds)]] = True
    at = np.flatnonzero(b[:-2] == 0xE2)
    third = b[at + 2]
    found[at[(b[at + 1] == 0x80) & ((third <= 0x8A) | np.isin(third, (0xA8, 0xA9, 0xAF))) | (b[at + 1] == 0x81) & (third == 0x9F)]] = True
    return found
