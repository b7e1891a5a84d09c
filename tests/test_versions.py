"""Versions of a keyed table: what an upsert rewrites, what readers see, what retention removes."""

from __future__ import annotations

import os

import pytest

from feedreel.sinks import versions
from feedreel.sinks.versions import LayeredTable, VersionedTable


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def table(spark, tmp_path):
    made = VersionedTable(spark, str(tmp_path), spark.range(1).selectExpr("id", "'' AS title").schema, buckets=8)
    made.upsert("1", spark.range(100).selectExpr("id", "'old' AS title"))
    return made


def test_an_upsert_rewrites_only_the_buckets_of_its_rows(spark, table):
    touched = table.upsert("2", spark.createDataFrame([(5, "new"), (500, "new")], "id long, title string"))
    before, after = table.parts("1"), table.parts("2")
    assert 1 <= len(touched) <= 2
    assert [b for b in before if before[b] != after[b]] == touched
    assert rows(table.read()) == sorted([(i, "new" if i == 5 else "old") for i in range(100)] + [(500, "new")], key=str)
    assert rows(table.read("1")) == sorted([(i, "old") for i in range(100)], key=str)


def test_rows_without_a_key_stay(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(1).selectExpr("id", "'' AS title").schema, buckets=1)
    table.upsert("1", spark.createDataFrame([(None, "kept"), (1, "old")], "id long, title string"))
    table.upsert("2", spark.createDataFrame([(1, "new")], "id long, title string"))
    table.upsert("3", spark.createDataFrame([], "id long, title string"))
    assert rows(table.read()) == [(1, "new"), (None, "kept")]


def test_an_unfinished_version_does_not_count(spark, table, tmp_path):
    os.makedirs(tmp_path / "versions" / "2" / "_temporary")
    assert table.names() == ["1"]
    with pytest.raises(ValueError, match="follow"):
        table.upsert("1", spark.createDataFrame([], "id long, title string"))


def test_retention_keeps_what_readers_need(spark, table):
    for version in "234":
        table.upsert(version, spark.createDataFrame([(int(version), version)], "id long, title string"))
    reader = table.read("3")
    want = rows(reader)
    assert table.retain(2) == []
    assert table.names() == ["3", "4"]
    assert rows(reader) == want
    assert len(rows(table.read())) == 100
    folders = {f"{part}/bucket={b}" for v in "34" for b, part in table.parts(v).items()}
    stored = {os.path.relpath(path, table.folder) for path, _, files in os.walk(f"{table.folder}/data") if "bucket=" in path and files}
    assert stored == folders


def test_retention_leaves_folders_of_earlier_runs_to_their_owner(spark, table):
    later = VersionedTable(spark, table.folder, table.schema)
    later.upsert("2", spark.range(100).selectExpr("id", "'new' AS title"))
    left = later.retain(1)
    assert f"{table.folder}/versions/1" in left and len(left) == 9
    assert all(os.path.exists(folder) for folder in left)


def test_layers_hold_only_new_rows_until_a_version_is_written_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "LAYERS", 3)
    table = LayeredTable(spark, str(tmp_path), spark.range(1).selectExpr("id", "'' AS title").schema)
    assert rows(table.read()) == []
    want, kept, stored = {}, {}, []
    for version in "12345":
        new = [(i, version) for i in range(0, 100, int(version))]
        table.upsert(version, spark.createDataFrame(new, "id long, title string"), stored=True)
        want |= dict(new)
        kept[version] = sorted(want.items(), key=str)
        (layer,) = set(table.parts(version).values()) - {part for v in "12345" if v < version for part in table.parts(v).values()}
        stored.append(spark.read.parquet(f"{tmp_path}/{layer}").count())
    assert stored == [100, 50, 34, 100, 20]
    assert all(rows(table.read(version)) == kept[version] for version in "12345")
    assert table.retain(2) == []
    assert [rows(table.read(version)) for version in "45"] == [kept["4"], kept["5"]]
