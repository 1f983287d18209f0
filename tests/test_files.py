"""Readers of landed files, on small files that the tests write."""

import datetime

import pytest
from ergolab.sources import files


def test_sensor_files_are_read_by_header(spark, tmp_path):
    (tmp_path / "a b" / "c").mkdir(parents=True)
    (tmp_path / "a b" / "one+1.csv").write_text("line_no,subject_id,activity_id,heart_rate,EE\n1,7,4,80,\n2,7,4,NaN,0.5\n")
    (tmp_path / "a b" / "c" / "two.csv").write_text("EE,x,heart_rate,activity_id,subject_id,line_no\n0.1,y,90,5,8,1\n")
    (tmp_path / "bad.csv").write_text("heart_rate,activity_id,line_no\n90,5,1\n")
    (tmp_path / "notes.txt").write_text("not a table\n")
    tree = files.read_sensor_tree(spark, str(tmp_path))
    found = sorted(tuple(r) for r in tree.samples.collect())
    assert found == [("a b/c/two.csv", 1, 8, 5, 90.0, 0.1), ("a b/one+1.csv", 1, 7, 4, 80.0, None), ("a b/one+1.csv", 2, 7, 4, None, 0.5)]
    assert [tuple(r) for r in tree.skipped.collect()] == [("bad.csv", ["ee", "subject_id"])]


def test_sensor_files_share_one_scan(spark, tmp_path):
    """Files are not listed and read again for every other header; values are found behind a quoted comma, too."""
    columns = ["line_no", "subject_id", "activity_id", "heart_rate", "EE"]
    for turn in range(5):
        names = columns[turn:] + columns[:turn]
        text = ",".join(['"a, ""b"""', *names]) + "\n" + ",".join(["x", *[str(10 * turn + columns.index(c)) for c in names]]) + "\n"
        (tmp_path / f"{turn}.csv").write_text(text)
    (tmp_path / "few.csv").write_text("EE,heart_rate,activity_id,subject_id\n54,53\n")
    samples = files.read_sensor_tree(spark, str(tmp_path)).samples
    rows = [(f"{t}.csv", *range(10 * t, 10 * t + 5)) for t in range(5)] + [("few.csv", None, None, None, 53, 54)]
    assert sorted(tuple(r) for r in samples.collect()) == rows
    assert samples._jdf.queryExecution().sparkPlan().toString().count("FileScan csv") == 1


def test_folder_without_sensor_files(spark, tmp_path):
    tree = files.read_sensor_tree(spark, str(tmp_path))
    assert tree.samples.count() == tree.skipped.count() == 0 and tree.samples.schema == files.SENSOR_SCHEMA
