"""Source round trips through fresh folders; no server or network is used.

Store records, card numbers and product rows below are made up for the tests.
"""

import json
import os

import pytest
from pyspark.errors import PySparkException

from storeledger.sources.documents import read_document_tables, read_page_cells, stack_page_tables, text_page_tables
from storeledger.sources.files import read_csv_text, read_json_documents
from storeledger.sources.rest import fetch_store_log
from storeledger.sources.store_api import latest_successful, store_record_table


def test_csv_keeps_text_and_nulls_markers(spark, tmp_folder):
    path = os.path.join(tmp_folder, "products.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('unnamed_0,product_name,product_price,ean\n')
        f.write('0,"Kettle, steel","£12.99",0012345\n')
        f.write('1,"Mug ""large""\nwith lid", 3.50 ,N/A\n')
        f.write('2,NULL,,""\n')
    rows = read_csv_text(spark, path, integer_columns=("unnamed_0",)).orderBy("unnamed_0").collect()
    assert [tuple(r) for r in rows] == [
        (0, "Kettle, steel", "£12.99", "0012345"),
        (1, 'Mug "large"\nwith lid', " 3.50 ", None),
        (2, None, None, None),
    ]


COLUMNS = ["timestamp", "month", "date_uuid"]


def test_json_documents_in_column_and_record_form(spark, tmp_folder):
    docs = {
        "a.json": {"timestamp": {"0": "01:00:00", "1": "02:00:00"}, "month": {"0": "3", "1": None},
                   "date_uuid": {"0": "u1", "1": "u2"}},
        "b.json": [{"timestamp": "03:00:00", "month": "4", "date_uuid": "u3"}],
        "c.json": {"timestamp": {"0": "04:00:00"}, "month": {"0": "5"}, "date_uuid": {"0": "u4"}},
    }
    for name, doc in docs.items():
        with open(os.path.join(tmp_folder, name), "w") as f:
            json.dump(doc, f)
    rows = sorted(tuple(r) for r in read_json_documents(spark, tmp_folder, COLUMNS).select(*COLUMNS).collect())
    assert rows == [("01:00:00", "3", "u1"), ("02:00:00", None, "u2"), ("03:00:00", "4", "u3"),
                    ("04:00:00", "5", "u4")]
    with open(os.path.join(tmp_folder, "d.json"), "w") as f:
        f.write('{"timestamp": {"0": ')
    with pytest.raises(PySparkException):
        read_json_documents(spark, tmp_folder, COLUMNS).collect()


def write_store_api(folder, records, broken=()):
    os.makedirs(os.path.join(folder, "store_details"))
    with open(os.path.join(folder, "number_stores"), "w") as f:
        json.dump({"number_stores": len(records)}, f)
    for i, rec in enumerate(records):
        if i in broken:
            continue
        with open(os.path.join(folder, "store_details", str(i)), "w") as f:
            json.dump(rec, f)


def test_store_api_source_fetches_in_parallel_ranges(spark, tmp_folder):
    records = [{"index": i, "store_code": f"ST-{i}", "address": "1 Road\nTown", "lat": None} for i in range(7)]
    write_store_api(tmp_folder, records)
    base = "file://" + tmp_folder
    log = fetch_store_log(spark, f"{base}/store_details", count_endpoint=f"{base}/number_stores",
                          headers={"x-api-key": "made-up-test-key"}, stores_per_partition=3)
    assert log.rdd.getNumPartitions() == 3
    table = store_record_table(log).orderBy("store_index").collect()
    assert [r.store_code for r in table] == [f"ST-{i}" for i in range(7)]
    assert table[0]["index"] == "0" and table[0].address == "1 Road\nTown" and table[0].lat is None


def test_store_api_source_fails_for_a_store_that_never_answers(spark, tmp_folder):
    write_store_api(tmp_folder, [{"index": 0}, {"index": 1}], broken=(1,))
    base = "file://" + tmp_folder
    log = fetch_store_log(spark, f"{base}/store_details", count=2, retries=1, time_limit=2)
    statuses = sorted((r.store_index, r.status) for r in log.collect())
    assert statuses == [(0, 200), (1, 404), (1, 404)]
    with pytest.raises(PySparkException):
        latest_successful(log).collect()


def test_text_pages_and_stacking_by_name(spark, tmp_folder):
    doc = ("card_number\texpiry_date\tcard_provider\n4000\t01/25\tVISA\n4001\t\tMaestro\n"
           "\fcard_provider\tcard_number expiry\n"
           "JCB\t4002 02/26\n")
    assert text_page_tables(doc.encode()) == [
        [{"card_number": "4000", "expiry_date": "01/25", "card_provider": "VISA"},
         {"card_number": "4001", "expiry_date": None, "card_provider": "Maestro"}],
        [{"card_provider": "JCB", "card_number expiry": "4002 02/26"}]]
    with open(os.path.join(tmp_folder, "cards.txt"), "w") as f:
        f.write(doc)
    out = read_document_tables(spark, tmp_folder)
    assert out.columns == ["card_number", "expiry_date", "card_provider", "card_number expiry"]
    key = lambda row: tuple("" if v is None else v for v in row)
    assert sorted((tuple(r) for r in out.collect()), key=key) == sorted([
        ("4000", "01/25", "VISA", None), ("4001", None, "Maestro", None), (None, None, "JCB", "4002 02/26")], key=key)
    cells = read_page_cells(spark, tmp_folder)
    assert stack_page_tables(cells, ["card_provider"]).count() == 3
