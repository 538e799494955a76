import random

import numpy as np

from tests.llm.helpers import empty, odd_documents, prose
from tidemark.llm.toxicity import fit_toxicity, language_threshold, toxicity_score, train_toxicity
from pyspark.sql import functions as F

# Made-up insults, so that the tests hold no real ones.
INSULTS = ["grobnik", "snarfel", "wuzzop", "drekkin"]


def labelled(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words, toxic = prose(seed * 10_000 + i).split(" "), i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "en", int(toxic)))
    return rows


def test_held_out_accuracy():
    learned, held = labelled(1, 400), labelled(2, 300)
    model = train_toxicity([r[1] for r in learned], np.array([r[3] for r in learned]), steps=400)
    right = (model.scores([r[1] for r in held]) >= 0.5) == np.array([r[3] for r in held], bool)
    assert right.mean() > 0.97


def test_scores_cover_whole_texts_and_odd_rows(spark):
    rows = labelled(1, 400)
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int"))
    assert set(model.thresholds) == {"en"}
    clean = " ".join(prose(i) for i in range(1000))
    low, high = model.scores([clean, f"{clean} {INSULTS[0]} {INSULTS[1]} {INSULTS[2]}"])
    assert low < 0.5 < high
    scored = odd_documents(spark).select(
        toxicity_score(model, F.col("text")).alias("score"), language_threshold(model, F.col("lang")).alias("threshold")
    )
    assert all(0 <= r.score <= 1 and 0 < r.threshold <= 1 for r in scored.collect())


def test_no_or_one_label(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    none = fit_toxicity(empty(spark, schema))
    clean = fit_toxicity(spark.createDataFrame([(1, "fine", "en", 0), (2, None, "en", 1), (3, "x", None, None)], schema))
    assert max(none.scores(["a", None, ""])) < 0.5 and max(clean.scores(["a"])) < 0.5
