"""Pack tokenized documents into training sequences by harmonic classes."""

from __future__ import annotations

import bisect
import itertools
from collections import defaultdict
from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.llm.encoding import read_tokenizer, shared_encoder
from trendflow.sources.tables import read_table

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Piece(NamedTuple):
    """Neighbouring ids of one document, the first of them at ``start`` among its ``doc_tokens``."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` ids and the others."""
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class HarmonicBins:
    """Fills one worker's sequences: class k holds documents of capacity / (k + 1) to capacity / k ids, exactly k to a sequence.

    A sequence that has its k documents waits until later, shorter ones have filled it up.
    Once ``most_waiting`` sequences wait, the next document is cut to fill the smallest
    gaps, so that few documents are cut and every sequence ends up full. Of a document
    longer than a sequence, whole sequences are cut off first.
    """

    def __init__(self, capacity: int, first_sequence: int, most_waiting: int = 256):
        self._capacity, self._next, self._most_waiting = capacity, first_sequence, most_waiting
        self._classes: dict[int, list[Piece]] = defaultdict(list)
        self._waiting: list[tuple[int, int, list[Piece]]] = []
        self._numbers = itertools.count()

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield piece, self._next, offset
            offset += len(piece.ids)
        self._next += 1

    def _wait(self, gap: int, pieces: list[Piece]) -> Iterator[tuple]:
        """Keep a sequence that lacks ``gap`` ids, or close it if it lacks none."""
        if gap:
            bisect.insort(self._waiting, (gap, next(self._numbers), pieces))
        else:
            yield from self._close(pieces)

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; gives (piece, sequence, offset) for all sequences that it completes."""
        piece = Piece(doc_id, 0, len(ids), ids)
        while len(piece.ids) >= self._capacity:
            head, piece = piece.cut(self._capacity)
            yield from self._close([head])
        if len(piece.ids):
            # A copy, so that a waiting rest does not keep all of a long document in memory.
            yield from self._place(piece._replace(ids=piece.ids.copy()) if piece.start else piece)

    def _place(self, piece: Piece) -> Iterator[tuple]:
        fits = bisect.bisect_left(self._waiting, (len(piece.ids),))
        if fits < len(self._waiting):
            gap, _, pieces = self._waiting.pop(fits)
            yield from self._wait(gap - len(piece.ids), [*pieces, piece])
            return
        if len(self._waiting) >= self._most_waiting:
            piece = yield from self._fill_gaps(piece)
        if len(piece.ids):
            count = self._capacity // len(piece.ids)
            own = self._classes[count]
            own.append(piece)
            if len(own) == count:
                del self._classes[count]
                yield from self._wait(self._capacity - sum(len(x.ids) for x in own), own)

    def _fill_gaps(self, piece: Piece) -> Generator[tuple, None, Piece]:
        """Cut ``piece`` to fill the smallest gaps, as far as it goes; returns what is left of it."""
        filled = 0
        while filled < len(self._waiting) and self._waiting[filled][0] <= len(piece.ids):
            gap, _, pieces = self._waiting[filled]
            head, piece = piece.cut(gap)
            yield from self._close([*pieces, head])
            filled += 1
        del self._waiting[:filled]
        return piece

    def finish(self) -> Iterator[tuple]:
        """Close all sequences: the last ones are filled by cutting, and what remains ends at powers of two."""
        left = []
        for piece in itertools.chain.from_iterable(self._classes.values()):
            piece = yield from self._fill_gaps(piece)
            left.append(piece)
        left += itertools.chain.from_iterable(pieces for _, _, pieces in self._waiting)
        total = sum(len(x.ids) for x in left)
        left = [x for x in reversed(left) if len(x.ids)]
        while total:
            size = lacking = min(self._capacity, 1 << total.bit_length() - 1)
            pieces = []
            while lacking:
                head, rest = left.pop().cut(lacking)
                pieces.append(head)
                lacking -= len(head.ids)
                if len(rest.ids):
                    left.append(rest)
            yield from self._close(pieces)
            total -= size


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into pieces and place them in sequences of at most ``capacity`` ids.

    Each document's ids, followed by ``end_id``, lie in exactly one piece each, and most
    documents that fit a sequence stay whole. Workers fill their own sequences in one pass
    over their part of the input; nothing is shuffled, and a lost task is repeated with the
    same result. No sequence is padded, since a worker's last ones may end at a power of two. A null or empty text packs as its end id
    alone; repeated rows are packed as often as they occur; other columns are ignored;
    an empty table gives no pieces. Rows hold the ids as little-endian 32-bit integers.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    tokenizer = read_tokenizer(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 40)
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4")

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            made = [(p.doc_id, p.start, len(p.ids), p.doc_tokens, sequence, offset, p.ids.tobytes()) for p, sequence, offset in placed]
            *numbers, ids = zip(*made) if made else [()] * 7
            return pa.record_batch([*(pa.array(x, pa.int64()) for x in numbers), pa.array(ids, pa.binary())],
                                   ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

        for batch in batches:
            made: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                made += bins.add(doc_id, np.concatenate([ids, end]))
                if len(made) >= 20_000:
                    yield rows(made)
                    made = []
            yield rows(made)
        yield rows([*bins.finish()])

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
