"""A JSON document read in splits of a few bytes gives the rows of the whole; broken ones fail."""

import json
import random

import pytest

from storeledger.sources import large_json

COLUMNS = ["a", "b", "c"]
# Made up to hold all that could mislead a reader that starts in the middle.
TEXTS = ["x", "", "1,2,,3", 'say "hi", {ok}', "end\\", '": {', "[é],\n世", None, '\\",\\"', "}},{{", "a,b,c,d,e,f,g,h,i,j"]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def rows_of(n: int) -> list[dict]:
    rng = random.Random(n)
    return [{c: rng.choice(TEXTS) for c in COLUMNS} for _ in range(n)]


def by_column(rows: list[dict]) -> dict:
    labels = {c: [*range(len(rows))] for c in COLUMNS}
    labels["b"].reverse()
    return {c: {str(i): rows[i][c] for i in labels[c] if c == "a" or rows[i][c] is not None} for c in ("b", "a", "c")}


@pytest.mark.parametrize("form", [by_column, list])
@pytest.mark.parametrize("indent", [None, 2])
def test_any_split_gives_the_same_rows(spark, small_splits, monkeypatch, tmp_path, form, indent):
    monkeypatch.setattr(large_json, "BLOCK_CHARACTERS", 40)
    rows = rows_of(60)
    (tmp_path / "one.json").write_text(json.dumps(form(rows), indent=indent, ensure_ascii=indent is None) + "\n", encoding="utf-8")
    found = large_json.read_large_json(spark, str(tmp_path / "one.json"), COLUMNS).collect()
    assert {r.row: {c: r[c] for c in COLUMNS} for r in found} == {str(i): r for i, r in enumerate(rows)}
    assert len(found) == len(rows)


def test_numbers_keep_their_text(spark, tmp_path):
    (tmp_path / "one.json").write_text('[{"a": 1.50, "b": true}, {}, {"c": 007e1}]'.replace("007e1", "7e1"))
    found = large_json.read_large_json(spark, str(tmp_path), COLUMNS).collect()
    assert {(r.row, r.a, r.b, r.c) for r in found} == {("0", "1.50", "true", None), ("2", None, None, "7e1")}


@pytest.mark.parametrize("spoil", [
    lambda t: t[:-1], lambda t: t + ",", lambda t: t + "}", lambda t: t.replace('"7": ', '"7" ', 1),
    lambda t: t.replace('"11": "', '"11": ', 1),
    lambda t: t.replace(', "9"', ',, "9"', 1), lambda t: t.replace('"3": ', '"3": {}, "x": ', 1), lambda t: t.replace("}", ",}", 1),
    lambda t: t.replace('{"0"', '{,"0"', 1), lambda t: t.replace('"5": ', "'5': ", 1)])
def test_a_fault_anywhere_fails(spark, small_splits, tmp_path, spoil):
    good = json.dumps({c: {str(i): f"value {i}" for i in range(40)} for c in COLUMNS})
    (tmp_path / "one.json").write_text(spoil(good))
    with pytest.raises(Exception, match="JSON|Expecting|Extra data|delimiter|no text|property name|no object"):
        large_json.read_large_json(spark, str(tmp_path), COLUMNS).collect()


def test_what_is_gathered_does_not_grow_with_the_document():
    pa = pytest.importorskip("pyarrow")

    def survey(rows: int) -> int:
        texts = json.dumps({"a": {str(i): "x" for i in range(rows)}}).split(",")
        batch = pa.record_batch([["f"] * rows, [0] * rows, [1] * rows, texts], ["file", "start", "size", "value"])
        return sum(len(row) for found in large_json._survey([batch]) for row in found.column(0).to_pylist())

    assert survey(10_000) < survey(10) + 50
