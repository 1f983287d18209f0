"""Cases that the corpus operators meet rarely; all texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ergolab.llm import decontamination, embedding_duplicates, near_duplicates, packing, secrets, token_counts, toxicity
from ergolab.session import run_folder

DOCS = "doc_id long, text string"


def test_a_zero_byte_is_part_of_a_word(spark):
    found = near_duplicates.near_duplicates(spark.createDataFrame([(1, "a\0b c d"), (2, "a b c d")], DOCS), 3, 85)
    assert {r["doc_id"]: r["n_shingles"] for r in found.collect()} == {1: 1, 2: 2}


@pytest.mark.parametrize("compared, links", [([], {(1, 2)}), ([(1, 2)], set())])
def test_a_pair_that_was_not_compared_before_is_compared(spark, compared, links):
    """Both classes hold the same shingles but for one; their signatures had too little in common."""
    pair = "main long, class long"
    sets = spark.createDataFrame([(1, list(range(20))), (2, list(range(19)))], "class long, shingles array<long>")
    apart, members = spark.createDataFrame([(1, 2)], pair), spark.createDataFrame([(1, 1), (2, 2)], pair)
    found = near_duplicates._links_of_rest(apart, members, spark.createDataFrame(compared, pair), lambda wanted: sets, 85)
    assert {tuple(sorted(r)) for r in found.collect() if r[0] != r[1]} == links


@pytest.mark.parametrize("rows", [1 << 20, 3])
def test_short_items_and_many_starts_are_looked_up(spark, monkeypatch, rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", rows)
    items = [(1, "w1 w2"), (2, "x"), (3, " ".join(f"k{i}" for i in range(15))), (4, "p q r s t")]
    texts = ["a w1 w2 b", "w2 w1", "x", " ".join(f"k{i}" for i in range(1, 15)), "p q r s", "p q r s t", None, "none here"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], DOCS)
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_hit"], tuple(r["items"])) for r in found) == [
        (0, 2, ("1",)), (0, 2, ("1",)), (1, 0, ()), (2, 1, ("2",)), (3, 14, ("3",)), (4, 0, ()), (5, 5, ("4",)), (6, 0, ()), (7, 0, ())
    ]


def test_the_end_of_text_mark_is_one_token(spark):
    texts = ["one<|endoftext|>two", "<|endoftext|>", "<|endoftext |>", " a  b\n\n c"]
    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.cut_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), packing.read_ranks())
    expected = {i: len(file.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["doc_tokens"] for r in pieces.collect()} == expected


def test_without_labels_no_document_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOCS)
    weights = toxicity.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert toxicity.keep_clean(docs, weights).count() == 2


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark):
    passage = " ".join(f"item{i}" for i in range(30))
    prose = {i: " ".join(f"word{i * 50 + k}" for k in range(60)) for i in range(6)}
    secret = "ab12" * 10  # made up for the test
    texts = {**prose, 6: prose[0], 7: prose[1] + " more", 8: passage, 9: f'token = "{secret}" ' + " ".join(f"w{i}" for i in range(40)), 10: None}
    root = run_folder(spark, "pipeline-test")
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS + ", lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, root)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {0, 1, 2, 3, 4, 5, 9, 10}
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("used <> end OR used > 2048").count() == 0


def test_the_forest_removes_false_positives(spark):
    # The credentials are made up for this test.
    harmless = ["cache_key = user_profile_v2_2024", "primary_key: customer_id2", 'sort_key = "order_date_2023"', "token: invoice-12-final-draft", "commit 9fceb02d0ae598e95dc970b74767f19372d61af8"]
    secret = {"password={}": "correcthorsebattery", "postgres://admin:{}@db.example": "sunny9day", "client_secret: {}": "Zk3vQ9x1LmP0aT7c", "api_key={}": "0f9a8b7c6d5e4f3a2b1c"}
    rows = [*harmless, *[form.format(value) for form, value in secret.items()]]
    clean = [r["text"] for r in secrets.redact_secrets(spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(rows)], DOCS)).orderBy("doc_id").collect()]
    assert clean == [f"see {t} here" for t in [*harmless, *[form.format("[SECRET]") for form in secret]]]


def test_forest_on_labelled_findings_that_it_has_not_seen(spark):
    schema = ", ".join(f"{c} double" for c in ["label", *secrets.FEATURES])
    frame = lambda seed: spark.createDataFrame([(y, *x) for x, y in secrets.example_findings(secrets.BUILT_IN, 3000, seed)], schema)
    judged = secrets.train(frame(1)).transform(secrets._vectors(frame(2)))
    assert judged.where("prediction = label").count() > 0.95 * judged.count()


def test_common_words_are_counted_by_text(spark):
    docs = spark.createDataFrame([(1, "Rare rare, word"), (2, "WORD once"), (3, None), (4, "")], DOCS)
    word, rare = secrets._word_hashes(["word", "rare"]).tolist()
    assert secrets.common_words(docs) - secrets.BUILT_IN == {word} and rare not in secrets.common_words(docs)
    assert secrets.common_words(docs.limit(0)) == secrets.BUILT_IN


def test_an_edit_after_a_large_insert_encodes_little(spark):
    encode = packing.tokenizer(packing.read_ranks()).encode_ordinary
    text, tree = "", token_counts.build_tree("", encode)
    text, encoded = token_counts.edit_text(text, tree, 0, 0, "some words and more " * 5_000, encode)
    assert encoded == 100_000
    for at, remove, insert in ((50_000, 0, "x"), (70, 30_000, " y "), (10, 1, "big insert " * 900), (5_000, 0, "z"), (10**6, 0, "end")):
        before = len(text)
        text, encoded = token_counts.edit_text(text, tree, at, remove, insert, encode)
        assert encoded < len(insert) + 4 * token_counts.SEGMENT_CHARS and before
        assert tree.sums[1].tolist() == [len(text), len(encode(text))]


def test_most_partners_at_the_least_cosine_are_met(spark):
    """Pairs turned by the largest allowed angle, in a space with enough rows for many cells."""
    r = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    rows = unit(r.normal(size=(2_000, 16)))
    turn = r.normal(size=rows.shape)
    turn = unit(turn - (turn * rows).sum(1)[:, None] * rows)
    rows = np.concatenate([rows, 0.981 * rows + (1 - 0.981**2) ** 0.5 * turn])
    data = [(k, [float(x) for x in v], 1) for k, v in enumerate(rows)]
    found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    linked = rows @ rows.T >= 0.98
    met, links = sum(row["n_links"] for row in found), int(linked.sum()) - len(rows)
    assert 0.98 * links <= met <= links
    joined = {row["vec_id"]: row["component_id"] for row in found}
    assert sum(joined[k] == joined[k + 2_000] for k in range(2_000)) >= 1_990
