"""The manifest of a dataset against a tree built row by row; all rows are made up for the test."""

from hashlib import sha256

import pytest

from ergolab.llm import manifest


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][a : a + 16]) for a in range(0, len(out[-1]), 16)])
    return out


def steps(tree, at):
    out = []
    for level in tree[:-1]:
        run = level[at - at % 16 : at - at % 16 + 16]
        out.append((run[: at % 16], run[at % 16 + 1 :]))
        at //= 16
    return out


def expected(rows):
    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=order) for s in sources}
    trees = {s: levels([r[2] for r in own[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    out = []
    for i, s in enumerate(sources):
        for k, (doc_id, _, leaf, claimed) in enumerate(own[s]):
            path = steps(trees[s], k) + steps(top, i)
            for before, after in path:
                claimed = digest([*before, claimed, *after])
            proof = digest(d for before, after in path for d in before + after)
            out.append((doc_id, leaf, trees[s][-1][0], top[-1][0], proof, claimed, claimed == top[-1][0]))
    return out


def made_up_rows():
    """One large source, sources on both sides of a full run, many small ones, odd ids and repeated rows."""
    sizes = {"big": 700, "run": 16, "more": 17, "one": 1, None: 3, "": 2, "ü": 5} | {f"s{i}": 1 for i in range(30)}
    rows = [(i, s, digest([str(s), str(i)])) for s, n in sizes.items() for i in range(n)]
    rows += [(5, "big", digest(["big", "5"])), (None, "more", digest(["x"]))]
    return [(i, s, d, digest([d]) if n % 9 == 0 else d) for n, (i, s, d) in enumerate(rows)]


SCHEMA = "doc_id long, source string, leaf string, claimed string"


@pytest.mark.parametrize("chunk_bits", [12, 5])
def test_proofs_equal_a_tree_built_row_by_row(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(manifest, "CHUNK_BITS", chunk_bits)
    rows = made_up_rows()
    found = manifest.verify(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows)))


def test_single_row_and_empty_table(spark):
    one = manifest.verify(spark.createDataFrame([("a", "s", digest(["x"]), digest(["x"]))], SCHEMA.replace("long", "string"))).first()
    assert one["verified"] and one["root"] == one["leaf"] and one["proof_sha256"] == digest([])
    assert manifest.verify(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_hash_tells_fields_and_nulls_apart(spark):
    df = spark.createDataFrame([("a", "b", 1), ("ab", "", 1), (None, "ü", None)], "x string, y string, n long")
    found = [r[0] for r in df.select(manifest.row_hash(df["x"], df["y"], df["n"])).collect()]
    assert found == [digest([t]) for t in ("1:a1:b1:1", "2:ab0:1:1", "-2:ü-")]
