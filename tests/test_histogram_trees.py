"""Forests and boosters on made-up rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from ergolab.ml import histogram_trees as H

FEATURES = ["a", "b", "c", "d"]


def made_up(n, seed):
    rng = np.random.RandomState(seed)
    d = pd.DataFrame(rng.rand(n, 4), columns=FEATURES)
    d["d"] = (d["d"] * 3).round()
    d["calories"] = 3 * d["a"] + np.sin(9 * d["b"]) + d["c"] * d["d"] + rng.normal(0, 0.1, n)
    return d


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up(3000, 0)).repartition(3).cache()


def r2(y, p):
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_rows_in_tasks_and_passes_over_blocks_give_the_same_trees(rows, monkeypatch):
    fits = [
        (H.TreeSpec(3, 5), None),
        (H.TreeSpec(12, 3, 0.1), F.col("a") > 0.3),
        (H.TreeSpec(4, None, 0.3, leaves=9, row_share=0.5, feature_share=0.5), None),
    ]
    in_tasks = H.fit_trees(rows, FEATURES, fits)
    monkeypatch.setattr(H, "TASK_ROWS", 0)
    monkeypatch.setattr(H, "PASS_NODES", 1024)
    in_passes = H.fit_trees(rows, FEATURES, fits)
    held = made_up(500, 1)[FEATURES].to_numpy()
    for a, b in zip(in_tasks, in_passes):
        assert np.abs(a.predict(held) - b.predict(held)).max() < 1e-9


def test_passes_send_only_splits_to_the_driver(rows, monkeypatch):
    """A few numbers per node, whatever the features, bins and blocks; stored predictions are checkpointed on the way."""
    fits, held = [(H.TreeSpec(7, 3, 0.2), None), (H.TreeSpec(3, 6), F.col("a") > 0.3)], made_up(500, 1)[FEATURES].to_numpy()
    in_tasks = H.fit_trees(rows, FEATURES, fits)
    sizes, take = [], H.GrowingTree.take
    monkeypatch.setattr(H.GrowingTree, "take", lambda tree, found: (sizes.append(found.size / len(tree.asked())), take(tree, found)))
    monkeypatch.setattr(H, "TASK_ROWS", 0)
    monkeypatch.setattr(H, "CHECKPOINT_EVERY", 2, raising=False)
    in_passes = H.fit_trees(rows, FEATURES, fits)
    assert sizes and max(sizes) < 10
    assert all(np.abs(a.predict(held) - b.predict(held)).max() < 1e-9 for a, b in zip(in_tasks, in_passes))


def test_limits_hold(rows):
    specs = [H.TreeSpec(3, None, 0.1, leaves=7), H.TreeSpec(3, None, min_split=400), H.TreeSpec(3, None, None, min_leaf=200), H.TreeSpec(2, 2)]
    leafy, split, leaf, shallow = H.fit_trees(rows, FEATURES, [(s, None) for s in specs])
    ends = lambda tree: tree.descend(H.binned(made_up(3000, 0)[FEATURES].to_numpy(), leafy.borders))
    assert all(len(np.unique(ends(t))) == 7 for t in leafy.trees)
    assert all(len(t.left) == 7 for t in shallow.trees)
    assert all(len(np.unique(ends(t))) <= 3000 / 200 * 1.2 for t in leaf.trees)
    assert all(8 < len(np.unique(ends(t))) < 60 for t in split.trees)


def test_accuracy_is_that_of_mllib_or_better(spark, rows):
    held = made_up(1000, 2)
    x = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    test = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.createDataFrame(held))
    ours = H.fit_trees(rows, FEATURES, [(H.TreeSpec(20, 8), None), (H.TreeSpec(30, 3, 0.2), None)])
    theirs = [
        RandomForestRegressor(labelCol="calories", numTrees=20, maxDepth=8, featureSubsetStrategy="all", seed=1),
        GBTRegressor(labelCol="calories", maxIter=30, maxDepth=3, stepSize=0.1, seed=1),
    ]
    for model, other in zip(ours, theirs):
        expected = r2(held["calories"], other.fit(x).transform(test).toPandas()["prediction"].to_numpy())
        assert r2(held["calories"], model.predict(held[FEATURES].to_numpy())) > expected - 0.01


def test_odd_rows(spark):
    """Gaps in features, missing labels, one row, one value and no rows at all."""
    schema = "a double, b double, calories double"
    data = [(None, 1.0, 5.0), (float("nan"), 1.0, 5.0), (1.0, 1.0, None), (1.0, 1.0, float("nan")), (2.0, 1.0, 1.0), (2.0, 1.0, 1.0)]
    specs = [(H.TreeSpec(5, 2), None), (H.TreeSpec(5, 2, 0.5), None), (H.TreeSpec(5, 2, 0.5), F.col("b") > 9)]
    df = spark.createDataFrame(data, schema)
    forest, boosted, unused = H.fit_trees(df, ["a", "b"], specs)
    assert boosted.predict(np.array([[np.nan, 1.0], [2.0, 1.0]])) == pytest.approx([5, 1], abs=0.2)
    assert [r["prediction"] for r in unused.transform(df).collect()] == [0.0] * 6
    assert forest.transform(df.limit(0)).count() == 0
    assert [m.predict(np.ones((1, 2)))[0] for m in H.fit_trees(df.limit(0), ["a", "b"], specs[:2])] == [0.0, 0.0]


def test_borders_need_few_rows_on_the_driver(spark, monkeypatch):
    """They are those of the rows with the smallest hashes, each copy counted, however many parts the rows have."""
    monkeypatch.setattr(H, "BORDER_ROWS", 500)
    data = pd.concat([made_up(4000, 3), made_up(300, 3)])
    data.loc[data.index % 7 == 0, "b"] = None
    rows = spark.createDataFrame(data).withColumn("b", F.when(~F.isnan("b"), F.col("b"))).repartition(16).cache()
    first = rows.select(*FEATURES).orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(500).toPandas()
    sent, collected = [], type(rows).toPandas
    monkeypatch.setattr(type(rows), "toPandas", lambda df: (sent.append(df), collected(df))[1])
    borders = H.find_borders(rows, FEATURES)
    assert max(df.count() for df in sent) < 4096
    assert not any("TakeOrdered" in df._jdf.queryExecution().toString() for df in sent)
    expected = H.find_borders(spark.createDataFrame(first).withColumn("b", F.when(~F.isnan("b"), F.col("b"))), FEATURES)
    assert all(np.array_equal(a, b) for a, b in zip(borders, expected))


def test_larger_sets_are_grown_in_a_few_tasks(spark, monkeypatch):
    """Without a pass for every level of every tree; the trees of a forest keep their order."""
    many = spark.range(60_000).select(*[F.rand(i).alias(f) for i, f in enumerate(FEATURES)]).withColumn("calories", F.col("a") + F.col("b"))
    monkeypatch.setattr(H, "_grown_in_passes", lambda *_: pytest.fail("one task can hold these rows"))
    models = H.fit_trees(many, FEATURES, [(H.TreeSpec(3, 2, 0.1), None)] * 9 + [(H.TreeSpec(25, 2), None)])
    assert [len(m.trees) for m in models] == [3] * 9 + [25]
    assert [t.number for t in models[-1].trees] == list(range(25))


def test_forests_are_scored_where_they_grow(rows):
    """Each on its own held-out rows, with the errors that its trees have on the driver."""
    learned = [F.col("a") > 0.3, F.col("a") <= 0.6]
    specs = [H.TreeSpec(12, None), H.TreeSpec(3, None, min_leaf=5)]
    found = H.held_out_errors(rows, FEATURES, [(s, c, ~c) for s, c in zip(specs, learned)])
    data = rows.toPandas()
    held = [data[data["a"] <= 0.3], data[data["a"] > 0.6]]
    for model, part, errors in zip(H.fit_trees(rows, FEATURES, list(zip(specs, learned))), held, found):
        error = part["calories"] - model.predict(part[FEATURES].to_numpy())
        assert errors["n"] == len(part)
        assert [errors["mae"], errors["mse"]] == pytest.approx([error.abs().mean(), (error**2).mean()])
        assert errors["r2"] == pytest.approx(r2(part["calories"], part["calories"] - error))


def test_a_stored_forest_predicts_like_one_in_memory(spark, rows, tmp_path, monkeypatch):
    """Though its trees are spread over tasks and rows of the table; equal rows and gaps are scored too."""
    monkeypatch.setattr(H, "STORED_NODES", 100)
    monkeypatch.setattr(H, "SCORED_NODES", 5000)
    stored = H.fit_stored_forest(rows, FEATURES, H.TreeSpec(12, None), str(tmp_path / "trees"))
    assert stored.nodes > 3 * 5000
    again = H.StoredForest.load(stored.save(str(tmp_path / "copy")))
    held = pd.concat([made_up(500, 1), made_up(50, 1)])
    held.loc[held.index % 9 == 0, "c"] = None
    scored = again.transform(spark.createDataFrame(held).repartition(3)).toPandas()
    model = H.fit_trees(rows, FEATURES, [(H.TreeSpec(12, None), None)])[0]
    assert len(scored) == 550
    assert scored["prediction"].to_numpy() == pytest.approx(model.predict(scored[FEATURES].to_numpy()))
