"""A fetch of store records that is stopped and goes on later."""

import json

import pytest

from storeledger.sources.rest import ANSWER_SCHEMA, web_api
from storeledger.sources.store_fetch import fetch_stores, fetched_records


def test_a_stopped_fetch_asks_only_for_missing_stores(spark, tmp_folder):
    asked = []

    def ask(stores):
        round_stores = [r.store_index for r in stores.collect()]
        if len(asked) == 3:
            asked.append([])
            raise ConnectionError("the line is down")
        asked.append(round_stores)
        return stores.selectExpr("store_index", "2L requests", "200 status", "timestamp_ntz'2024-01-01' fetched_at",
                                 "concat('record ', store_index) body")

    stores = spark.range(40).selectExpr("id store_index").union(spark.createDataFrame([(None,), (7,)], "i long"))
    fetch_stores(stores, ask, tmp_folder, rounds=8, stop_at=0.2)
    stopped = sum(map(len, asked))
    assert 8 <= stopped < 40 and fetched_records(spark, tmp_folder).count() == stopped
    for _ in range(2):  # the first of these runs meets the broken line, unless it came before
        try:
            fetch_stores(stores, ask, tmp_folder, rounds=8)
        except ConnectionError:
            assert fetched_records(spark, tmp_folder).count() == sum(map(len, asked))
    records = fetch_stores(stores, ask, tmp_folder, rounds=8).collect()
    assert sorted(i for part in asked for i in part) == list(range(40))
    assert sorted((r.store_index, r.requests, r.body) for r in records) == [(i, 2, f"record {i}") for i in range(40)]


def test_stores_without_an_answer_are_named_and_asked_again(spark, tmp_path):
    api, root = tmp_path / "api", str(tmp_path / "kept")
    api.mkdir()
    for i in (0, 1, 3):
        (api / str(i)).write_text(json.dumps({"index": i}))
    stores, ask = spark.range(4).selectExpr("id store_index"), web_api(api.as_uri(), parallel=2, retries=1, time_limit=1)
    with pytest.raises(LookupError, match="store 2$"):
        fetch_stores(stores, ask, root, rounds=2)
    assert sorted(r.store_index for r in fetched_records(spark, root).collect()) == [0, 1, 3]
    (api / "2").write_text("late")
    found = {r.store_index: (r.requests, r.body) for r in fetch_stores(stores, ask, root, rounds=2).collect()}
    assert found == {0: (1, '{"index": 0}'), 1: (1, '{"index": 1}'), 2: (3, "late"), 3: (1, '{"index": 3}')}


def test_no_stores(spark, tmp_folder):
    none = spark.createDataFrame([], "store_index long")
    assert fetch_stores(none, lambda stores: spark.createDataFrame([], ANSWER_SCHEMA), tmp_folder).count() == 0
