"""Toxicity scores: held-out accuracy on the labelled documents, and odd rows."""

from __future__ import annotations

from tests.llm.rows import documents
from trendflow.llm.toxicity import document_toxicity, features, fit_toxicity, score_toxicity


def test_features_see_disguised_words_and_address():
    lexicon = {"idio": 3.0}
    plain, disguised = features("you are an idiot", lexicon), features("you are an id1ot", lexicon)
    assert plain[1] > 0 and plain[6] == 1.0
    assert disguised[-1] > 0
    assert len(features(None, lexicon)) == len(features("", lexicon)) == len(plain)


def test_held_out_accuracy(spark, data_root):
    scored = document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    toxic, clean = [r.score for r in rows if r.toxic == 1], [r.score for r in rows if r.toxic == 0]
    auc = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert auc > 0.95
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.95
    assert scored.count() == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()


def test_odd_rows_and_one_class(spark):
    # Made-up texts and labels.
    docs = documents(spark, [(1, None), (2, ""), (3, "fine words"), (3, "fine words"), (4, "You scum!! " * 4000)])
    one_class = fit_toxicity(docs.selectExpr("*", "0 as label"))
    assert {r.score for r in score_toxicity(docs, one_class).collect()} == {0.0}
    rows = [(i, ("you idiot " if i % 3 == 0 else "good day ") + "some more words", i % 3 == 0) for i in range(300)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label boolean"))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    assert score_toxicity(documents(spark, {}), model).count() == 0
