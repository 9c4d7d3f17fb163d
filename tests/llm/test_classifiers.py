import random

from vaultline.llm.quality import fit_quality, keep_good_documents, score_quality
from vaultline.llm.toxicity import fit_chain, score_toxicity

SCHEMA = "doc_id long, text string, score string"


def made_documents(spark):
    """Invented texts: every third one is shouted, every fourth one holds an insult."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdeimnorst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 60))]
        if i % 4 == 0:
            words[5] = rng.choice(["nitwit", "numskull"])
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, "x"))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0), int("nitwit" in words)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "x")], SCHEMA)
    return docs, spark.createDataFrame([*labels, (902, None, None, None)], "doc_id long, quality int, toxic int, nitwit int")


def test_quality_of_held_out_documents(spark):
    docs, labels = made_documents(spark)
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == int(i % 3 != 0) for i in range(600)) > 590
    assert keep_good_documents(docs, labels.limit(0)).count() == 602


def test_toxicity_chain(spark):
    docs, labels = made_documents(spark)
    got = {r.doc_id: r for r in score_toxicity(docs, fit_chain(docs, labels, ["toxic", "nitwit"])).collect()}
    assert sum(got[i].predicted == int(i % 4 == 0) for i in range(600)) > 590
    assert len(got) == 602 and got[900].predicted == 0
    empty = fit_chain(docs, labels.limit(0), ["toxic", "nitwit"])
    assert {r.score for r in score_toxicity(docs, empty).collect()} == {0.5}
