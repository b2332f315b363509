"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code with separate control bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendflow.llm.encoding import read_tokenizer, shared_encoder
from trendflow.session import run_folder
from trendflow.sources.tables import read_table

#: About how many ids one file holds.
IDS_PER_FILE = 8_000_000
#: How many data bytes each of a control byte's four ids has, two bits each, lowest first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of one document's ranks: small ranks take one data byte, the largest four."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-len(ranks) % 4 + len(ranks), np.uint8)
    padded[:len(ranks)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of several documents, whose control and data bytes follow one another."""
    groups = -(-counts // 4)
    lengths = LENGTHS[control].ravel()
    place = np.arange(len(lengths)) - np.repeat(4 * (np.cumsum(groups) - groups), 4 * groups)
    lengths = lengths[place < np.repeat(counts, 4 * groups)]
    at = np.cumsum(lengths) - lengths
    ranks = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _binary(column: pa.Array) -> np.ndarray:
    """The bytes of a whole column, one value after another."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def write_id_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids under ``folder`` in ascending doc_id order, those without one first.

    ``folder`` gets ``ids`` (the ids as they come), ``ranks`` (each id's rank by its count
    over the whole corpus, ties to the smaller id) and ``files``: one file for each range
    of documents, its rows sorted, with control and data bytes apart. Each document ends
    in ``end_id``; null texts hold it alone. Rows with the same doc_id are all kept.
    Writing goes through Spark's committed writers, so a lost task leaves no partial file.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4")
        for batch in batches:
            ids = [np.concatenate([x, end]) for x in encoder.encode(batch.column(1).to_pylist())]
            small = [x.astype("<u2") if x.max() < 65536 else x for x in ids]
            yield pa.record_batch([batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in small], pa.binary())], ["doc_id", "n_ids", "ids"])

    def unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for n, x in zip(batch.column("n_ids").to_pylist(), batch.column("ids").to_pylist())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.concatenate([np.zeros(0, "<u2"), *unpack(batch)]), minlength=len(total))
            own[:len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_ids long, ids binary").write.option("compression", "zstd").parquet(f"{folder}/ids")
    stored = spark.read.parquet(f"{folder}/ids")
    counts = stored.select("n_ids", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the vocabulary at most.
    counts.select("id", "n", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank")).write.parquet(f"{folder}/ranks")
    ranked = spark.read.parquet(f"{folder}/ranks").toPandas()
    rank_of = np.zeros(int(ranked["id"].max()) + 1 if len(ranked) else 1, np.uint32)
    rank_of[ranked["id"]] = ranked["rank"]

    # Documents without a doc_id have no order among themselves, so they are dealt over the first files.
    unnamed = stored.filter("doc_id is null").agg(F.sum("n_ids")).first()[0] or 0
    first = -(-unnamed // IDS_PER_FILE)
    files = (int(ranked["n"].sum()) - unnamed) // IDS_PER_FILE + 1
    cuts = stored.select(F.percentile_approx("doc_id", [k / files for k in range(1, files)] or [0.5], 10 * files + 1000)).first()[0]
    cuts = np.array(cuts or [], np.int64)[:files - 1]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_ranks(rank_of[x]) for x in unpack(batch)]
            named = first + np.searchsorted(cuts, batch.column("doc_id").fill_null(0).to_numpy(), "left")
            part = np.where(batch.column("doc_id").is_null().to_numpy(False), np.arange(len(named)) % max(first, 1), named)
            yield pa.record_batch([pa.array(part, pa.int32()), batch.column("doc_id"), batch.column("n_ids"), pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                                  ["part", "doc_id", "n_ids", "control", "data"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds each document's place in its file, whose rows one task sees in order."""
        before = 0
        for batch in batches:
            n = batch.column("n_ids").to_numpy()
            yield batch.append_column("start", pa.array(before + np.cumsum(n) - n, pa.int64()))
            before += int(n.sum())

    columns = "part int, doc_id long, n_ids long, control binary, data binary"
    (stored.mapInArrow(code, columns).repartitionById(first + files, "part").sortWithinPartitions("doc_id")
     .mapInArrow(place, f"{columns}, start long").write.option("compression", "zstd").parquet(f"{folder}/files"))


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the id files: doc_id, start (ids of all documents before it), n_ids and ids (little-endian 32-bit)."""
    ranked = spark.read.parquet(f"{folder}/ranks").select("id", "rank").toPandas()  # at most the vocabulary
    id_of = np.zeros(len(ranked) + 1, "<u4")
    id_of[ranked["rank"]] = ranked["id"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n_ids").to_numpy()
            raw = id_of[decode_ranks(_binary(batch.column("control")), _binary(batch.column("data")), counts)].tobytes()
            ends = (4 * np.cumsum(counts)).tolist()
            yield pa.record_batch([*(batch.column(c) for c in ("part", "doc_id", "start", "n_ids")), pa.array([raw[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                                  ["part", "doc_id", "start_in_part", "n_ids", "ids"])

    files = spark.read.parquet(f"{folder}/files")
    # One row for each file.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    offsets = sizes.select("part", (F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("part_ids")).alias("part_start"))
    decoded = files.mapInArrow(decode, "part int, doc_id long, start_in_part long, n_ids long, ids binary")
    return decoded.join(F.broadcast(offsets), "part").select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_ids", "ids")


def stored_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to id files and read them back, with a checksum of each document's ids."""
    folder = run_folder(spark, "id-files")
    write_id_files(read_table(spark, data_dir, "documents"), folder)
    return read_id_files(spark, folder).select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
