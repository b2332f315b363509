"""Token alignment agrees with comparing every token of one tokenizer with every token of the other. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.rows import documents
from trendflow.llm import token_alignment as TA
from trendflow.llm.encoding import read_tokenizer

TEXTS = ["Hello world, émigré  naïve\n\n 東京タワー 🎉 x", "<s> </s> <|endoftext|> <0x41>", "  lead and tail  ", "a", "tab\tand\r\nline", "Hello world again", "the the the the", "x" * 300]


def _tokens(aligner: TA.Aligner, text: str) -> tuple[list, list]:
    """(start, end, id) of each token of both, from the tokenizers themselves."""
    out = []
    for ids, table in ((aligner._a.encode_apart([" " + text])[0].tolist(), aligner.a_bytes), (aligner._b.encode(text), aligner.b_bytes)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        out.append(list(zip([0, *ends], ends, ids)))
    return tuple(out)


def _expected(aligner: TA.Aligner, docs: dict[int, str | None]) -> dict:
    links, out = {}, {}
    for doc_id, text in docs.items():
        if not text or "▁" in text:
            links[doc_id], out[doc_id] = [], (0, 0, 0, 0, "")
            continue
        a, b = _tokens(aligner, text)
        shared, start, groups = sorted({x[1] for x in a} & {x[1] for x in b}), 0, []
        for end in shared:
            groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= end) for side in (a, b)))
            start = end
        links[doc_id] = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        out[doc_id] = (len(a), len(b), len(shared), len(links[doc_id]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(p for own in links.values() for p in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {k: (*v[:4], sum(counts[p] == highest[p[1]] for p in links[k]), sum(counts[p] for p in links[k]), v[4]) for k, v in out.items()}


def test_alignment_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(TA, "BLOCK_BYTES", 200)  # several blocks
    docs = dict(enumerate([None, "", "▁ is no space", *TEXTS]))
    with open(TA.default_piece_model_path(), "rb") as f:
        aligner = TA.Aligner(read_tokenizer(), f.read())
    rows = TA.align_tokens(documents(spark, docs)).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
    assert len(rows) == len(docs)
    assert got == _expected(aligner, docs)


def test_stored_files_hold_few_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(TA, "BLOCKS_PER_FILE", 2)
    monkeypatch.setattr(TA, "run_folder", lambda *_: f"{tmp_path}/blocks")
    docs = {i: "some words " * 60_000 for i in range(5)}  # a block each
    assert TA.align_tokens(documents(spark, docs).coalesce(1)).count() == len(docs)
    assert sorted(pq.ParquetFile(f).metadata.num_rows for f in tmp_path.glob("blocks/*.parquet")) == [1, 2, 2]


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    rows = TA.align_tokens(documents(spark, [(None, "one two"), (7, "one two"), (7, "one two")])).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["7", "7", "None"]
    assert len({tuple(r)[1:] for r in rows}) == 1 and rows[0].count_sum == 3 * rows[0].n_links
    assert TA.align_tokens(documents(spark, [])).count() == 0


def test_gallop_finds_every_rank():
    pick = random.Random(5)
    for _ in range(200):
        long = np.unique(np.array([pick.randrange(1, 400) for _ in range(pick.randrange(1, 90))] + [400]))
        short = np.unique(np.array([pick.randrange(1, 401) for _ in range(pick.randrange(1, 60))]))
        guess = np.array([pick.randrange(len(long)) for _ in short])
        assert TA.gallop(short, long, guess).tolist() == np.searchsorted(long, short).tolist()
