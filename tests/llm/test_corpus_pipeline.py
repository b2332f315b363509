"""Every stage of the corpus pipeline takes effect and keeps what it should."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendflow.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark):
    """The documents before the first stage and after each one, by stage name."""
    data_dir, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), tempfile.mkdtemp()
    made = {"documents": read_table(spark, data_dir, "documents")}
    docs = made["documents"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = made[name] = spark.read.parquet(f"{folder}/{name}")
    return made | {"labels": read_table(spark, data_dir, "labels")}


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_toxic_documents_go_and_clean_ones_stay(stages):
    toxic = {r.doc_id: r.toxic for r in stages["labels"].filter("toxic is not null").collect()}
    kept = ids(stages["toxicity"])
    known = ids(stages["documents"]) & toxic.keys()
    clean = {i for i in known if not toxic[i]}
    assert len(clean & kept) >= 0.97 * len(clean)
    assert len((known - clean) & kept) <= 0.3 * len(known - clean)


def test_no_text_stays_twice_and_each_stage_only_removes(stages):
    names = ["documents", "toxicity", "near_duplicates", "decontamination", "personal_data"]
    for before, after in zip(names, names[1:]):
        assert stages[after].columns == stages["documents"].columns
        assert ids(stages[after]) <= ids(stages[before])
    texts = stages["near_duplicates"].filter("size(split(text, ' ')) > 20").select("text")
    assert texts.count() == texts.distinct().count()
    lost = stages["toxicity"].join(stages["near_duplicates"], "doc_id", "left_anti")
    assert 0 < lost.count() < stages["toxicity"].count() / 2


def test_redaction_keeps_every_document_and_its_length_is_right(stages):
    before, after = stages["decontamination"], stages["personal_data"]
    assert before.count() == after.count()
    assert after.filter(F.col("n_chars") != F.length("text")).count() == 0
    secret = 'token = "[0-9a-f]{40}"'
    assert before.filter(F.regexp_like("text", F.lit(secret))).count() > 0
    assert after.filter(F.regexp_like("text", F.lit(secret))).count() == 0


def test_packing_holds_every_document_once(stages):
    packed = stages["packing"].groupBy("doc_id").agg(F.sum("length").alias("placed"), F.max("doc_tokens").alias("tokens"))
    assert ids(packed) == ids(stages["personal_data"])
    assert packed.filter("placed != tokens").count() == 0
