"""Loads from the original delivery formats give the same tables as from the extracts.

Each test writes the small sample extract in the format its source delivers (CSV,
column-oriented JSON documents, plain-text page documents, one file per store
record behind a ``file:`` API) into a temporary folder, then loads it.
"""

import json
import os

import pyarrow.parquet as pq

from storeledger import jobs

from .conftest import data_dir


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def sample(name):
    return pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).to_pylist()


def test_products_from_csv(spark, tmp_path):
    csv_dir = str(tmp_path / "csv")
    (spark.read.parquet(os.path.join(data_dir("sf0.001"), "raw_products.parquet")).repartition(3)
     .write.option("header", True).option("escape", '"').option("nullValue", "").csv(csv_dir))
    got = jobs.load_dim_products(spark, "", out_dir=str(tmp_path / "a"), csv_path=csv_dir)
    want = jobs.load_dim_products(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "b"))
    assert same_rows(got, want)


def test_date_times_from_json_documents(spark, tmp_path):
    rows = sample("raw_date_times")
    folder = tmp_path / "json"
    folder.mkdir()
    columns = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]
    for d, start in enumerate(range(0, len(rows), 400)):
        chunk = rows[start:start + 400]
        doc = {c: {str(i): r[c] for i, r in enumerate(chunk)} for c in columns}
        (folder / f"doc-{d}.json").write_text(json.dumps(doc))
    got = jobs.load_dim_date_times(spark, "", out_dir=str(tmp_path / "a"), json_path=str(folder))
    want = jobs.load_dim_date_times(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "b"))
    assert same_rows(got, want)


def test_cards_from_text_documents(spark, tmp_path):
    rows = sample("raw_cards")
    columns = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed", "card_number_expiry_date"]
    folder = tmp_path / "docs"
    folder.mkdir()
    pages = []
    for start in range(0, len(rows), 40):
        page = rows[start:start + 40]
        present = [c for c in columns if any(r[c] is not None for r in page)]
        lines = ["\t".join(present)] + ["\t".join(r[c] or "" for c in present) for r in page]
        pages.append("\n".join(lines))
    for d in range(0, len(pages), 10):
        (folder / f"cards-{d}.txt").write_text("\f".join(pages[d:d + 10]))
    got = jobs.load_dim_card_details(spark, "", out_dir=str(tmp_path / "a"), documents_path=str(folder))
    want = jobs.load_dim_card_details(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "b"))
    assert same_rows(got, want)


def test_stores_from_the_api(spark, tmp_path):
    latest = {}
    for r in sample("store_responses"):
        if r["status"] == 200 and (r["store_index"] not in latest or r["fetched_at"] > latest[r["store_index"]][0]):
            latest[r["store_index"]] = (r["fetched_at"], r["body"])
    api = tmp_path / "api"
    (api / "store_details").mkdir(parents=True)
    (api / "number_stores").write_text(json.dumps({"number_stores": len(latest)}))
    for i, (_, body) in latest.items():
        (api / "store_details" / str(i)).write_text(body)
    base = "file://" + str(api)
    got = jobs.load_dim_store_details(spark, "", out_dir=str(tmp_path / "a"), endpoint=f"{base}/store_details",
                                      count_endpoint=f"{base}/number_stores")
    want = jobs.load_dim_store_details(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "b"))
    assert same_rows(got, want)


def test_users_from_a_saved_snapshot(spark, tmp_path):
    snapshot = os.path.join(data_dir("sf0.001"), "raw_users.parquet")
    got = jobs.load_dim_users(spark, "", out_dir=str(tmp_path / "a"), snapshot_path=snapshot)
    want = jobs.load_dim_users(spark, data_dir("sf0.001"), out_dir=str(tmp_path / "b"))
    assert same_rows(got, want)
