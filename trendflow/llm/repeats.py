"""Remove text that occurs more than once, by sorting shards of suffixes and merging them symbol by symbol."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.session import run_folder
from trendflow.sources.tables import read_table

#: Bytes that must occur again to be removed, and the bytes of one symbol of a suffix.
REPEAT, SYMBOL = 400, 50
#: A window's anchor is the least hash of this many bytes in it.
ANCHOR = 64
#: Bytes of text that are scanned at once; the low bits of an anchor's rank hold its place in them.
CHUNK = 1 << 20
#: Suffixes of one shard, and stretches of one anchor that a task compares before they are split by content.
SHARD, CROWD = 50_000, 1_000
#: Suffixes that a task compares at once; only one anchor's own may be more.
TOGETHER = 100_000
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def rolling(b: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on (16 to 64)."""
    h = (b.astype(np.uint64) + np.uint64(1)) * _MIX
    width = 1
    while width < size:
        step = min(width, size - width)
        h = (h[:-step] * _MIX) ^ (h[step:] * _MIX2)
        h ^= h >> np.uint64(31)
        width += step
    return h


def stretches(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """The windows of ``REPEAT`` bytes of each text, in runs that share an anchor.

    Gives text number, first window, number of windows, anchor and a digest of all the
    run's bytes. Equal windows have equal anchors at equal places, wherever they occur.
    """
    waiting: list[tuple[int, int, bytes]] = []
    size = 0
    for k, text in enumerate(texts):
        for start in range(0, max(1, len(text) - REPEAT + 1), CHUNK // 2):
            part = text[start:start + CHUNK // 2 + REPEAT - 1]
            if len(part) >= REPEAT:
                if size + len(part) > CHUNK:
                    yield from _chunk_stretches(waiting)
                    waiting, size = [], 0
                waiting.append((k, start, part))
                size += len(part)
    if waiting:
        yield from _chunk_stretches(waiting)


def _chunk_stretches(parts: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int, int, bytes]]:
    raw = b"".join(p for _, _, p in parts)
    ends = np.cumsum([len(p) for _, _, p in parts])
    h = rolling(np.frombuffer(raw, np.uint8), ANCHOR)
    rank = (h & ~np.uint64(CHUNK - 1)) | np.arange(len(h), dtype=np.uint64)
    span = REPEAT - ANCHOR + 1
    padded = np.full(-(-len(rank) // span) * span, 2**64 - 1, np.uint64)
    padded[:len(rank)] = rank
    rows = padded.reshape(-1, span)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(rank) - span + 1
    least = np.minimum(after[:windows], before[span - 1:span - 1 + windows])
    inside = np.ones(windows, bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - REPEAT + 1):end] = False
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
    n = np.diff(np.append(first, windows))
    kept = inside[first]
    first, n = first[kept], n[kept]
    own = np.searchsorted(ends, first, "right")
    anchors = h[(least[first] & np.uint64(CHUNK - 1)).astype(np.int64)].view(np.int64)
    starts = np.concatenate([[0], ends])
    for part, at, count, anchor in zip(own.tolist(), first.tolist(), n.tolist(), anchors.tolist()):
        k, offset, _ = parts[part]
        yield k, offset + at - int(starts[part]), count, anchor, xxhash.xxh3_128_digest(raw[at:at + count + REPEAT - 1])


def merge_shards(shards: list[np.ndarray]) -> np.ndarray:
    """Which suffixes of the sorted ``shards``, as these list them, equal another one in all symbols.

    A shard is a table of suffixes in sorted order, a column for each symbol. The merge starts
    with all suffixes in one interval, shard after shard. Each pass refines the interleave by one
    more symbol within the intervals that earlier symbols left equal; where the symbol
    changes, the common prefix ends. Intervals of one suffix are done and leave the passes;
    those that remain after the last symbol are the repeats.
    """
    symbols = np.concatenate(shards)
    interval = np.zeros(len(symbols), np.int64)
    live = np.arange(len(symbols))
    for column in range(symbols.shape[1]):
        if not len(live):
            break
        # Runs that the shards have sorted already are merged, not sorted anew, by the stable sort.
        order = np.lexsort((symbols[live, column], interval[live]))
        live = live[order]
        old, symbol = interval[live], symbols[live, column]
        new = np.concatenate([[True], (old[1:] != old[:-1]) | (symbol[1:] != symbol[:-1])])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(live)))
        interval[live] = np.repeat(np.arange(len(first)), size)
        live = live[np.repeat(size > 1, size)]
    repeated = np.zeros(len(symbols), bool)
    repeated[live] = True
    return repeated


def part_of(first: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    """Which of its anchor's ``parts`` compares a suffix, by its first symbol."""
    return (first >> np.uint64(40)) % np.asarray(parts).astype(np.uint64)


def repeated_windows(anchors: np.ndarray, texts: list[bytes], counts: np.ndarray, salt: np.ndarray, salts: np.ndarray) -> list[np.ndarray]:
    """For each stretch (its anchor, bytes and number of windows) which windows occur in any other place of these stretches."""
    ends = np.cumsum([len(t) for t in texts])
    h = rolling(np.frombuffer(b"".join(texts), np.uint8), SYMBOL)
    at = np.repeat(ends - [len(t) for t in texts] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    first = h[at]
    mine = part_of(first, np.repeat(salts, counts)) == np.repeat(salt, counts).astype(np.uint64)
    where = np.flatnonzero(mine)
    suffixes = np.stack([np.repeat(anchors, counts).view(np.uint64)[where], *(h[at[where] + k] for k in range(0, REPEAT, SYMBOL))], 1)
    shards, places = [], []
    for k in range(0, len(where), SHARD):
        own = suffixes[k:k + SHARD]
        order = np.lexsort(own.T[::-1])
        shards.append(own[order])
        places.append(where[k + order])
    found = np.zeros(len(at), bool)
    if shards:
        found[np.concatenate(places)] = merge_shards(shards)
    return np.split(found, np.cumsum(counts)[:-1])


def _runs(flags: np.ndarray) -> list[int]:
    """First and last position (exclusive) of each run of true flags, flat."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).tolist()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_pylist()
        rows = [*stretches([t.encode() for t in batch.column("text").to_pylist()])]
        k, start, count, anchor, content = zip(*rows) if rows else [()] * 5
        yield pa.record_batch([pa.array([keys[x] for x in k], pa.int64()), pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(anchor, pa.int64()), pa.array(content, pa.binary())],
                              ["key", "start", "count", "anchor", "content"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are to be compared, from the texts that hold them, and the parts that need them."""
    def parts(raw: bytes, count: int, salts: int) -> list[int]:
        return [0] if salts == 1 else np.unique(part_of(rolling(np.frombuffer(raw, np.uint8), SYMBOL)[:count], salts)).tolist()

    for batch in batches:
        rows = [(key, x["start"], x["anchor"], x["count"], x["salts"], raw[x["start"]:x["start"] + x["count"] + REPEAT - 1])
                for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "wanted"))) for raw in [text.encode()] for x in wanted]
        for k in range(0, len(rows), 20_000):
            key, start, anchor, count, salts, raw = zip(*rows[k:k + 20_000])
            yield pa.record_batch([pa.array(key, pa.int64()), pa.array(start, pa.int64()), pa.array(anchor, pa.int64()), pa.array(count, pa.int32()), pa.array(salts, pa.int32()), pa.array(raw, pa.binary()),
                                   pa.array(map(parts, raw, count, salts), pa.list_(pa.int32()))], ["key", "start", "anchor", "count", "salts", "bytes", "parts"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the stretches of each anchor; the partition's rows come sorted by anchor and salt."""
    def compared(t: pa.Table) -> pa.RecordBatch:
        counts = t["count"].to_numpy().astype(np.int64)
        flags = repeated_windows(t["anchor"].to_numpy(), t["bytes"].to_pylist(), counts, t["salt"].to_numpy(), t["salts"].to_numpy())
        return pa.record_batch([t["key"].combine_chunks(), t["start"].combine_chunks(), pa.array([_runs(x) for x in flags], pa.list_(pa.int32()))], ["key", "start", "runs"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(last, last[-1]))
        if cut or held and held[-1].column("anchor")[-1].as_py() != last[0]:
            yield from map(compared, _portions(pa.Table.from_batches([*held, batch.slice(0, cut)])))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from map(compared, _portions(pa.Table.from_batches(held)))


def _portions(t: pa.Table) -> Iterator[pa.Table]:
    """``t``, sorted by anchor and salt, in tables of about ``TOGETHER`` suffixes that keep what is compared together."""
    anchor, salt = t["anchor"].to_numpy(), t["salt"].to_numpy()
    ends = np.append(np.flatnonzero((anchor[1:] != anchor[:-1]) | (salt[1:] != salt[:-1])) + 1, len(t))
    upto = np.append(0, np.cumsum(t["count"].to_numpy().astype(np.int64)))
    start = 0
    for end, following in zip(ends.tolist(), [*ends[1:].tolist(), None]):
        if following is None or upto[following] - upto[start] > TOGETHER:
            yield t.slice(start, end - start)
            start = end


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw, out, at, n, gone = text.encode(), [], 0, 0, 0
            last = -1
            for start, end in sorted((x["start"], x["end"]) for x in found or ()):
                if start > last:
                    out.append(raw[at:start])
                    n += 1
                gone += max(0, end - max(start, last))
                at = last = max(last, end)
            out.append(raw[at:])
            kept.append(b"".join(out))
            removed.append(gone)
            spans.append(n)
        yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as doc_id, kept (UTF-8 bytes), n_removed and n_spans.

    Every byte goes that some 400-byte string covers which starts anywhere else too, in the
    same text or another; matches never cross texts, and all are judged on the input.
    Null texts count as empty; texts under 400 bytes stay whole; rows are all kept.

    Each text's windows are gathered in stretches around anchors, which equal windows share.
    Stretches of equal bytes are counted, without their text. Only where an anchor has
    stretches that differ are their bytes, once each, brought together: their suffixes are
    sorted in shards and the shards merged. An anchor with very many different stretches is
    split by the suffixes' first symbols; a stretch goes only to the parts that compare some of
    its windows, so copies grow with the text and not with the number of parts.
    """
    spark = docs.sparkSession
    folder = run_folder(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    texts.filter(F.octet_length("text") >= REPEAT).select("key", "text").mapInArrow(_scan, "key long, start long, count int, anchor long, content binary").write.option("compression", "zstd").parquet(f"{folder}/stretches")
    found = spark.read.parquet(f"{folder}/stretches")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "count")).alias("one"))
    # A stretch that occurs once is known by its place; only the others are looked up by content.
    distinct.select("anchor", F.when(F.col("n") > 1, F.col("content")).alias("content"), "one.*").write.option("compression", "zstd").parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor", F.ceil(F.col("kinds") / CROWD).cast("int").alias("salts"))
    wanted = distinct.join(mixed, "anchor").groupBy("key").agg(F.collect_list(F.struct("start", "anchor", "count", "salts")).alias("wanted"))
    # With the same columns as in the last join, the texts are shuffled once for both.
    cut = texts.join(wanted, "key").dropDuplicates(["key"]).select("doc_id", "key", "text", "wanted").mapInArrow(_cut, "key long, start long, anchor long, count int, salts int, bytes binary, parts array<int>")
    salted = cut.withColumn("salt", F.explode("parts")).drop("parts")
    salted = salted.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
    partly = salted.mapInArrow(_merge, "key long, start long, runs array<int>").filter(F.size("runs") > 0)

    pairs = F.transform(F.sequence(F.lit(0), (F.size("runs") / 2 - 1).cast("int")), lambda k: F.struct((F.col("start") + F.col("runs")[2 * k]).alias("start"), (F.col("start") + F.col("runs")[2 * k + 1] + REPEAT - 1).alias("end")))
    whole = found.select("key", "start", "content").join(distinct.filter("content is not null").select("content", "count"), "content")
    spans = whole.select("key", F.struct("start", (F.col("start") + F.col("count") + REPEAT - 1).alias("end")).alias("span")).unionByName(partly.select("key", F.explode(pairs).alias("span")))
    spans = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_remove, "doc_id long, kept binary, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document when repeated text is removed."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
