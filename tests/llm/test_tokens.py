"""Packing and id files, against the tokenizers library itself."""

from __future__ import annotations

import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents
from trendflow.llm.encoding import Encoder, default_tokenizer_path, read_tokenizer
from trendflow.llm.id_files import decode_ranks, encode_ranks, read_id_files, write_id_files
from trendflow.llm.packing import HarmonicBins, pack_documents

# Made-up texts: odd white space, long words, nulls, repeats.
TEXTS = {7: "The cat sat on the mat.\nIt's warm, isn't it?", 1: None, 2: "", 3: "a  b \n\n c\t d e  ", 4: "word " * 3000, 5: "x" * 5000, 6: "“Où” — 12.5% \0 y",
         8: "The cat sat on the mat.\nIt's warm, isn't it?", 9: " lead", 10: "<|endoftext|> ends"}


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(ids_of):
    encoder = Encoder(read_tokenizer(), cache_ids=50)
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(list(TEXTS.values()))] == [ids_of(x) for x in TEXTS.values()]
    assert list(encoder.encode([])) == []


def test_packing_keeps_every_id_once_without_padding(spark, ids_of):
    pieces = pack_documents(documents(spark, TEXTS).repartition(3), capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(TEXTS)
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        ids = b"".join(bytes(p.token_ids) for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*ids_of(TEXTS[doc_id]), 1]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids) // 4}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 64 and total & (total - 1) == 0


def test_packing_cuts_few_documents_that_fit():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(4, 1, 5000).astype(int) + 1, 2000)
    bins = HarmonicBins(512, 7)
    placed = [x for k, n in enumerate(lengths) for x in bins.add(k, np.arange(n, dtype="<u4"))] + [*bins.finish()]
    pieces, sequences = defaultdict(list), defaultdict(int)
    for piece, sequence, offset in placed:
        assert offset == sequences[sequence]
        sequences[sequence] += len(piece.ids)
        pieces[piece.doc_id].append(piece)
    for k, n in enumerate(lengths):
        assert np.concatenate([p.ids for p in sorted(pieces[k], key=lambda p: p.start)]).tolist() == list(range(n))
    assert min(sequences) == 7 and max(sequences.values()) == 512
    assert sum(n < 512 for n in sequences.values()) <= 9
    assert sum(len(pieces[k]) > 1 for k, n in enumerate(lengths) if n <= 512) < 0.03 * len(lengths)


def test_packing_an_empty_table_and_a_bad_capacity(spark):
    assert pack_documents(documents(spark, {})).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, {}), capacity=100)


def test_rank_code_round_trip():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 1 << bits, n) for bits, n in ((7, 5), (16, 0), (17, 9), (32, 4), (8, 1))]
    coded = [encode_ranks(x) for x in docs]
    control, data = (np.frombuffer(b"".join(x), np.uint8) for x in zip(*coded))
    assert decode_ranks(control, data, np.array([len(x) for x in docs])).tolist() == np.concatenate(docs).tolist()


def test_id_files_round_trip(spark, ids_of, monkeypatch):
    monkeypatch.setattr("trendflow.llm.id_files.IDS_PER_FILE", 2000)
    folder = f"{tempfile.mkdtemp()}/ids"
    write_id_files(documents(spark, TEXTS).repartition(4), folder)
    before = 0
    rows = sorted(read_id_files(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted(TEXTS)
    for r in rows:
        expected = np.array([*ids_of(TEXTS[r.doc_id]), 2], "<u4")
        assert (r.start, r.n_ids) == (before, len(expected))
        assert zlib.crc32(r.ids) == zlib.crc32(expected.tobytes())
        before += len(expected)


def test_documents_without_an_id_come_first(spark, ids_of, monkeypatch):
    monkeypatch.setattr("trendflow.llm.id_files.IDS_PER_FILE", 20)
    folder = f"{tempfile.mkdtemp()}/ids"
    texts = [(i if i % 3 else None, f"text number {i} of many") for i in range(-12, 18)]
    write_id_files(documents(spark, texts), folder)
    rows = sorted(read_id_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] * 10 + sorted(i for i, _ in texts if i is not None)
    assert sorted(r.ids for r in rows) == sorted(np.array([*ids_of(t), 2], "<u4").tobytes() for _, t in texts)
    assert [r.start for r in rows] == [sum(x.n_ids for x in rows[:k]) for k in range(len(rows))]


def test_id_files_of_an_empty_table(spark):
    folder = f"{tempfile.mkdtemp()}/ids"
    write_id_files(documents(spark, {}), folder)
    assert read_id_files(spark, folder).count() == 0
