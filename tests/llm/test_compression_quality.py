"""The compression classifier on made-up prose and junk."""

import random

import pytest

from ergolab.llm import compression_quality as Q

rng = random.Random(3)
SYLLABLES = ["ba", "con", "der", "est", "fin", "gra", "hel", "ion", "jun", "kel", "lor", "men"]


def prose():
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 300))) + "."


def junk():
    return rng.choice([lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "$$$ ### ")])(prose())


@pytest.fixture(scope="module")
def rows():
    return [(i, *((junk(), 0) if i % 4 == 0 else (prose(), 1))) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(None, 1), (1, None), (9999, 0)], "doc_id long, label int")
    return Q.train(docs, labels)


def test_held_out_texts_are_told_apart(spark, rows, model):
    held = spark.createDataFrame([r for r in rows if r[0] >= 400], "doc_id long, text string, good int")
    found = Q.score(held, model).collect()
    assert sum((r["quality"] >= 0.7) == r["good"] for r in found) >= 0.95 * len(found)


def test_odd_texts_keep_their_rows_and_columns(spark, model):
    odd = [(None, None, 1.0), (1, "", 2.0), (2, "x", 3.0), (3, prose() * 300, 4.0), (3, "x", 3.0)]
    found = Q.score(spark.createDataFrame(odd, "doc_id long, text string, quality double"), model)
    assert found.columns == ["doc_id", "text", "quality"]
    scores = [r["quality"] for r in found.collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert Q.score(found.limit(0), model).count() == 0


@pytest.mark.parametrize("labels, expected", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)])
def test_without_both_labels_all_texts_score_alike(spark, labels, expected):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    fitted = Q.train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    assert {r["quality"] for r in Q.score(docs, fitted).collect()} == {expected}
