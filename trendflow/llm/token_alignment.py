"""Align the tokens of two tokenizers over the same texts, and count corpus-wide which of their ids overlap.

Both tokenizers cut a text at byte offsets. The ends that both share part it into groups, and
two tokens are linked where their byte ranges overlap. The shorter list of ends is looked up
in the longer by a galloping search; from the ranks found there follow groups and links.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendflow.llm.encoding import default_tokenizer_path, read_tokenizer, shared_encoder
from trendflow.session import run_folder
from trendflow.sources.tables import read_table

#: Bytes of text that are aligned at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Aligned blocks in a stored file at most. Spark reads and writes up to some thousand rows of a file at once, and a block is a row of about 2 MB.
BLOCKS_PER_FILE = 16
PER_TEXT = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = f"block string, doc_id array<long>, {', '.join(f'{c} array<long>' for c in PER_TEXT)}, groups_sha256 array<string>, slots binary, pairs array<long>, pair_links array<long>"
ALIGNED = f"doc_id long, {', '.join(f'{c} long' for c in PER_TEXT)}, n_best long, count_sum long, groups_sha256 string"


def default_piece_model_path() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def gallop(short: np.ndarray, long: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value of ``short`` how many values of ``long`` are smaller; both rise strictly, and ``long`` reaches as far.

    Every value starts at its ``guess``, doubles its steps until it has passed its place and
    halves what it leapt over, all values side by side.
    """
    below, above = guess.copy(), guess.copy()
    step, going = 1, np.arange(len(short))
    while len(going := going[(below[going] > 0) & (long[below[going] - 1] >= short[going])]):
        above[going] = below[going]
        below[going] = np.maximum(0, below[going] - step)
        step *= 2
    step, going = 1, np.arange(len(short))
    while len(going := going[long[above[going]] < short[going]]):
        below[going] = above[going] + 1
        above[going] = np.minimum(len(long) - 1, above[going] + step)
        step *= 2
    going = np.flatnonzero(below < above)
    while len(going):
        middle = (below[going] + above[going]) // 2
        less = long[middle] < short[going]
        below[going[less]] = middle[less] + 1
        above[going[~less]] = middle[~less]
        going = going[below[going] < above[going]]
    return below


def even_guess(n_short: np.ndarray, n_long: np.ndarray) -> np.ndarray:
    """Where each token of the shorter side would lie in the longer if both cut every text evenly; takes each text's tokens."""
    within = np.arange(n_short.sum()) - np.repeat(np.cumsum(n_short) - n_short, n_short)
    return np.repeat(np.cumsum(n_long) - n_long, n_short) + within * np.repeat(n_long, n_short) // np.repeat(n_short, n_short)


def overlaps(short: np.ndarray, long: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of two lists of token ends with an equal last one, and the ends in ``short`` that both share.

    Gives the links' indices in ``short`` and in ``long``, and a flag for each end of ``short``.
    """
    smaller = gallop(short, long, guess)
    shared = long[smaller] == short
    first = np.append(0, (smaller + shared)[:-1])
    count = smaller - first + 1
    of = np.repeat(np.arange(len(short)), count)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(count) - count - first, count), shared


class Aligner:
    """Both tokenizers with each id's bytes: ``a`` byte-level, ``b`` of sentencepiece."""

    def __init__(self, a_json: str, b_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = shared_encoder(a_json)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        vocabulary = Tokenizer.from_str(a_json).get_vocab(with_added_tokens=True)
        plain = {c: i for i, c in enumerate(_byte_letters())}
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(plain[c] for c in token) if all(c in plain for c in token) else token.encode()
        self.b_bytes = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        # A group is written as its ids with commas, "|" between the two sides and ";" after it.
        self._written = [f"{i}{end}" for ends, n in ((",|", len(self.a_bytes)), (",;", len(self.b_bytes))) for end in ends for i in range(n)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text with a space before it, by both; none where either loses or changes bytes."""
        none = np.empty(0, np.int64)
        spaced = [f" {text}" for text in texts]
        for text, a, b in zip(spaced, self._a.encode(spaced), self._b.encode(texts, num_threads=1)):
            raw = text.encode()
            same = len(raw) > 1 and b"".join(map(self.a_bytes.__getitem__, a.tolist())) == raw == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a.astype(np.int64), np.array(b, np.int64)) if same else (none, none)

    def written_groups(self, a: np.ndarray, b: np.ndarray, a_closes: np.ndarray, b_closes: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Every token as written, group after group and A before B, and the number of tokens up to each group's end."""
        a_end, b_end = np.flatnonzero(a_closes) + 1, np.flatnonzero(b_closes) + 1
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.append(0, b_end)[a_group]] = a + a_closes * len(self.a_bytes)
        out[np.arange(len(b)) + a_end[b_group]] = b + b_closes * len(self.b_bytes) + 2 * len(self.a_bytes)
        return list(map(self._written.__getitem__, out.tolist())), a_end + b_end


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(i if i in printable else next(others)) for i in range(256)]


@functools.lru_cache(maxsize=1)
def _shared_aligner(a_json: str, b_model: bytes) -> Aligner:
    return Aligner(a_json, b_model)


def align_block(aligner: Aligner, texts: list[str]) -> dict:
    """Figures of each text, the distinct linked id pairs (A id * 2**32 + B id) with their links, and each text's links as places in that list."""
    ids = list(aligner.encode(texts))
    n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
    a, b = (np.concatenate([np.empty(0, np.int64), *(x[side] for x in ids)]) for side in (0, 1))
    zeros = np.zeros(len(texts), np.int64)
    if not len(a):
        return {"n_a": zeros, "n_b": zeros, "n_groups": zeros, "n_links": zeros, "groups_sha256": [""] * len(texts), "slots": np.empty(0, "<u4"), "pairs": a, "pair_links": a}
    a_ends, b_ends = np.cumsum(aligner.a_size[a]), np.cumsum(aligner.b_size[b])
    a_closes, b_closes = np.zeros(len(a), bool), np.zeros(len(b), bool)
    if len(a) <= len(b):
        a_of, b_of, a_closes = overlaps(a_ends, b_ends, even_guess(n_a, n_b))
        b_closes[b_of[np.append(a_of[1:] != a_of[:-1], True)][a_closes]] = True
    else:
        b_of, a_of, b_closes = overlaps(b_ends, a_ends, even_guess(n_b, n_a))
        a_closes[a_of[np.append(b_of[1:] != b_of[:-1], True)][b_closes]] = True

    a_upto = np.cumsum(n_a)
    groups = np.append(0, np.cumsum(a_closes))[a_upto]
    links = np.searchsorted(a_of, a_upto)
    written, group_ends = aligner.written_groups(a, b, a_closes, b_closes)
    token_ends = np.append(0, group_ends)[groups]
    digests = [hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip([0, *token_ends[:-1].tolist()], token_ends.tolist())]
    pairs, slots, counts = np.unique(a[a_of] << 32 | b[b_of], return_inverse=True, return_counts=True)
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links, prepend=0), "groups_sha256": digests, "slots": slots.astype("<u4"), "pairs": pairs, "pair_links": counts}


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        text = text.as_py() or ""
        if texts and size + len(text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
    if texts:
        yield ids, texts


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the two tokenizers' tokens meet in each row of ``docs`` (doc_id, text), and how usual their links are.

    ``a_path`` names a byte-level BPE file of the ``tokenizers`` library, ``b_path`` a
    sentencepiece model; both default to the files under TOKENIZER_DIR. A text is encoded with
    a space before it. Gives its tokens, groups and links; ``n_best``, the links whose id pair is the most
    frequent one of its B id in all texts (ties included); ``count_sum``, the sum over its links of their
    pairs' counts in all texts; and a digest of its groups. Null and empty texts, and texts that a tokenizer
    does not give back byte for byte, count zero and have an empty digest. Every row gives one row,
    repeated rows and null ids too; other columns are ignored.

    Texts are aligned in blocks, which are stored with their distinct id pairs. Only these meet
    the corpus-wide counts, one row for each block and pair, however often a pair occurs.
    """
    spark = docs.sparkSession
    a_json = read_tokenizer(a_path or default_tokenizer_path())
    with open(b_path or default_piece_model_path(), "rb") as f:
        b_model = f.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(a_json, b_model)
        for batch in batches:
            for ids, texts in _blocks(batch):
                made = align_block(aligner, texts)
                row = {"block": os.urandom(12).hex(), "doc_id": ids, **made, "slots": made["slots"].tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=layout)

    layout = pa.schema([("block", pa.string()), ("doc_id", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in PER_TEXT), ("groups_sha256", pa.list_(pa.string())),
                        ("slots", pa.binary()), ("pairs", pa.list_(pa.int64())), ("pair_links", pa.list_(pa.int64()))])
    folder = run_folder(spark, "token-alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, BLOCK).write.option("compression", "zstd").option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(folder)
    blocks = spark.read.parquet(folder)

    linked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("slot", "pair"))
    counts = linked.groupBy("pair.pairs").agg(F.sum("pair.pair_links").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("pairs").bitwiseAND(2**32 - 1)))
    counts = counts.select("pairs", "n", (F.col("n") == highest).alias("best"))
    known = linked.select("block", "slot", F.col("pair.pairs").alias("pairs")).join(counts, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slot", "n", "best"))).alias("found"))
    rows = blocks.drop("pairs", "pair_links").join(known, "block", "left").select("*", "found.n", "found.best").drop("found", "block")
    return rows.mapInArrow(_sum_up, ALIGNED)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the corpus-wide counts of each text's links."""
    def added(row: pa.RecordBatch) -> pa.RecordBatch:
        column = {name: row.column(name)[0].values for name in row.schema.names if name not in ("slots", "n", "best")}
        upto = np.append(0, np.cumsum(column["n_links"].to_numpy()))
        sums = {"n_best": np.zeros(len(upto) - 1, np.int64), "count_sum": np.zeros(len(upto) - 1, np.int64)}
        if upto[-1]:
            slots = np.frombuffer(row.column("slots")[0].as_buffer(), "<u4")
            for name, values in (("n_best", row.column("best")[0].values.to_numpy(zero_copy_only=False).astype(np.int64)), ("count_sum", row.column("n")[0].values.to_numpy())):
                sums[name] = np.diff(np.append(0, np.cumsum(values[slots]))[upto])
        return pa.record_batch([column["doc_id"], *(column[c] for c in PER_TEXT), *map(pa.array, sums.values()), column["groups_sha256"]],
                               ["doc_id", *PER_TEXT, *sums, "groups_sha256"])

    for batch in batches:
        for k in range(batch.num_rows):
            yield added(batch.slice(k, 1))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers under TOKENIZER_DIR cut every document."""
    return align_tokens(read_table(spark, data_dir, "documents"))
