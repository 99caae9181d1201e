"""Cues learned from labels, and decisions that hang on the words around them. All texts here are made up."""

from __future__ import annotations

from empcast.llm import toxicity


def scores(spark, texts, toxic, new):
    """Scores of ``new`` texts after learning from ``texts``, each of which occurs forty times."""
    rows = [(i * len(texts) + j, text, y) for i in range(40) for j, (text, y) in enumerate(zip(texts, toxic))]
    rows += [(-1 - i, text, None) for i, text in enumerate(new)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs.drop("toxic"), docs.where("toxic is not null")).collect()}
    return [found[-1 - i] for i in range(len(new))]


def test_unlisted_words_are_learned(spark):
    texts = ["you blorfhead", "such a blorfhead", "the sea is calm", "you like the sea"]
    found = scores(spark, texts, [1, 1, 0, 0], ["Blorfhead!", "calm", "blorfheads", None])
    assert [r.predicted for r in found] == [1, 0, 0, 0]


def test_negation_report_and_target_change_decisions(spark):
    plain, context = "an idiot", ["never an idiot", "was called an idiot"]
    for other in context:
        assert [r.predicted for r in scores(spark, [plain, other], [1, 0], [plain, other])] == [1, 0]
    assert [r.predicted for r in scores(spark, ["you are an idiot", plain], [1, 0], ["you are an idiot", plain])] == [1, 0]
