"""Token counts that follow edits: segment trees over a text's words, re-encoded only where an edit touches them."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendflow.llm.encoding import read_tokenizer, shared_encoder

#: No token spans a space that stands alone between other characters, so texts are cut there.
LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class WordCounts:
    """Token counts of words; each distinct word is encoded once while the words known take ``most`` characters or less."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], most: int = 20_000_000):
        self._encode, self._most, self._chars = encode, most, 0
        self._known: dict[str, int] = {}

    def __call__(self, words: list[str]) -> list[int]:
        if self._chars > self._most:
            self._known, self._chars = {}, 0
        known = self._known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            known.update(zip(new, map(len, self._encode(new))))
            self._chars += sum(map(len, new))
        return [known[w] for w in words]


@functools.lru_cache(maxsize=1)
def shared_counts(tokenizer_json: str) -> WordCounts:
    """The worker process's own word counts, kept from task to task."""
    return WordCounts(shared_encoder(tokenizer_json).encode_apart)


class CountTree:
    """A text's words as leaves, with sums of characters and tokens over every subtree."""

    def __init__(self, text: str, count: Callable[[list[str]], list[int]]):
        self._count, self.leaves = count, LONE_SPACE.split(text)
        self._size = 1 << (len(self.leaves) - 1).bit_length()
        self._sums = np.zeros((2 * self._size, 2), np.int64)
        self._sums[self._size:self._size + len(self.leaves)] = np.stack([[*map(len, self.leaves)], count(self.leaves)], 1)
        width = self._size
        while width > 1:
            self._sums[width // 2:width] = self._sums[width:2 * width].reshape(-1, 2, 2).sum(1)
            width //= 2

    @property
    def chars(self) -> int:
        return int(self._sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where the leaf starts."""
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if at >= start + self._sums[node, 0]:
                start += int(self._sums[node, 0])
                node += 1
        return node - self._size, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self._size
        change = np.array([len(text), tokens]) - self._sums[node]
        while node:
            self._sums[node] += change
            node //= 2

    def edit(self, start: int, length: int, replacement: str) -> int:
        """Replace ``length`` characters from ``start`` on; returns how many characters were encoded again."""
        start = min(max(start, 0), self.chars)
        end = min(start + max(length, 0), self.chars)
        # The words on both sides are the context in which the edited ones may merge or part.
        first, at = self._find(max(start - 1, 0)) if self.chars else (0, 0)
        if at:
            first, at = self._find(at - 1)
        last, last_at = self._find(min(end, self.chars - 1)) if self.chars else (0, 0)
        after = last_at + len(self.leaves[last])
        if after < self.chars:
            last, _ = self._find(after)
        region = "".join(self.leaves[first:last + 1])
        region = region[:start - at] + replacement + region[end - at:]
        pieces, slots = LONE_SPACE.split(region), last - first + 1
        pieces = pieces[:slots - 1] + ["".join(pieces[slots - 1:])]
        pieces += [""] * (slots - len(pieces))
        for leaf, (piece, tokens) in enumerate(zip(pieces, self._count(pieces)), first):
            self._set(leaf, piece, tokens)
        return len(region)


def edited_token_counts(docs: DataFrame, edits: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as doc_id, n_before, n_tokens (after its edits) and n_encoded_again (characters).

    ``edits`` (doc_id, edit_no, start, length, replacement) apply in the order of edit_no,
    each to the text that the one before left; ties go by start, length and replacement.
    Positions are in code points and are cut to the text; null lengths and replacements
    count as none. Null texts are empty, and edits may fill them. Documents without edits are
    only counted; edits of unknown documents are ignored. One document's edits depend on each
    other, so one task applies them.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared_counts(tokenizer)
        for batch in batches:
            before, after, again = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                tree = CountTree(text or "", count)
                before.append(tree.tokens)
                again.append(sum(tree.edit(x["start"] or 0, x["length"] or 0, x["replacement"] or "") for x in own or ()))
                after.append(tree.tokens)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (before, after, again))], ["doc_id", "n_before", "n_tokens", "n_encoded_again"])

    ordered = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("edit_no", "start", "length", "replacement"))).alias("edits"))
    return docs.select("doc_id", "text").join(ordered, "doc_id", "left").select("doc_id", "text", "edits").mapInArrow(apply, "doc_id long, n_before long, n_tokens long, n_encoded_again long")
