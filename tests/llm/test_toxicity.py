"""Toxicity on small labelled texts made up for the tests."""

import random

from pyspark.sql import functions as F

from somnus.llm.toxicity import fit_toxicity, score_toxicity

WORDS = [f"word{i}" for i in range(300)]


def labelled(n=600, seed=1):
    """Insults mark the toxic half; 'muslims' occurs in many of those texts and in few others."""
    rng = random.Random(seed)
    for i in range(n):
        toxic = i % 2
        words = rng.choices(WORDS, k=20)
        if toxic:
            words[3] = rng.choice(["idiot", "scum", "moron"]) if i % 6 else "wretched"
        if rng.random() < (0.8 if toxic else 0.02):
            words[9] = "muslims"
        yield i, " ".join(words), toxic


def scores(rows, texts, **options):
    data = list(labelled())
    docs, labels = rows([x[:2] for x in data], "doc_id long, text string"), rows([(i, y) for i, _, y in data], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, **options)
    new = rows(list(enumerate(texts)), "doc_id long, text string")
    return [r.toxicity_score for r in score_toxicity(new, model).orderBy("doc_id").collect()]


def test_insults_score_high_on_unseen_texts(rows):
    bad = [f"you {w} word1 word2" for w in ("idiot", "SCUM", "moron")]
    good = ["word5 word6 word7 word8", "", None, "never seen before"]
    got = scores(rows, bad + good)
    assert min(got[:3]) > 0.7 > 0.5 > max(got[3:])


def test_neutral_group_mentions_are_not_flagged(rows):
    text = ["muslims " + " ".join(WORDS[:12])]
    with_pairs, without = scores(rows, text, counterfactual_weight=20.0)[0], scores(rows, text, counterfactual_weight=0.0)[0]
    assert with_pairs < 0.5 and with_pairs < without - 0.1


def test_odd_rows_keep_columns(rows):
    model = fit_toxicity(rows([], "doc_id long, text string"), rows([], "doc_id long, toxic int"))
    docs = rows([(1, "a", 7.0), (1, "a", 7.0), (None, None, None)], "doc_id long, text string, toxicity_score double")
    got = score_toxicity(docs.withColumn("tag", F.lit("x")), model)
    assert got.columns == ["doc_id", "text", "tag", "toxicity_score", "is_toxic"] and got.count() == 3
