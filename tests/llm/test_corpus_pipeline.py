"""The corpus pipeline on small made-up tables with odd rows.

All texts, insults and addresses here are made up for the tests.
"""

import random

import corpus_pipeline
import pytest

SCHEMA = ("doc_id long, text string, source string, lang string, n_chars long, "
          "copies int, node string, cluster string, mix string, place int")  # the last five clash
WORDS = "the of river stone green walks over under lantern quiet maple seven harbour glass wind paper".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))


def write_tables(spark, folder, texts, toxic):
    rows = [(i, t, "abc"[i % 3] if i % 7 else None, "en", len(t or ""), 1, "n", "c", "m", 2) for i, t in enumerate(texts)]
    rows += [(None, "a row without an id " + prose(7000, 30), None, None, None, None, None, None, None, None)] * 2
    spark.createDataFrame(rows if texts else [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in toxic), 1) for i in range(len(texts)) if i % 3]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage made of 300 ordinary, 60 toxic, 20 copied and several odd documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i, 60) for i in range(300)]
    toxic = set(range(300, 360))
    texts += [f"{prose(i, 20)}. {WORDS[i % 7]} grumblewort {WORDS[i % 9]}. {prose(i + 500, 20)}" for i in toxic]
    texts += [texts[1]] * 20 + [texts[2] + " more", None, "", " \n", "short", prose(9000, 30_000),
                                prose(9001, 40) + " write to jo.x@mail.example.com"]
    write_tables(spark, folder, texts, toxic)
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, folder)
        path = f"{folder}/{name.replace(' ', '_')}"
        made.write.parquet(path)
        docs = spark.read.parquet(path)
        out.append(docs)
    return folder, texts, toxic, out


def test_every_stage_but_the_last_keeps_the_columns(spark, stages):
    folder, _, _, out = stages
    want = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert [d.columns for d in out[:-1]] == [want] * (len(out) - 1)


def test_toxic_documents_go_and_clean_ones_stay(stages):
    _, texts, toxic, out = stages
    ids = {r.doc_id for r in out[0].select("doc_id").collect()}
    assert ids == {*range(len(texts)), None} - toxic


def test_one_of_each_group_of_copies_stays(stages):
    _, texts, toxic, out = stages
    ids = sorted(r.doc_id for r in out[1].filter("doc_id is not null").select("doc_id").collect())
    assert ids == [i for i in range(len(texts)) if i not in toxic and not 360 <= i < 381]
    assert out[1].filter("doc_id is null").count() == 1


def test_masked_texts_and_packed_pieces_are_whole(stages):
    _, texts, _, out = stages
    masked = {r.doc_id: r for r in out[2].collect()}
    last = masked[len(texts) - 1]
    assert last.text == prose(9001, 40) + " write to <email>" and last.n_chars == len(last.text)
    assert masked[5].text == texts[5] and masked[381].text is None
    mixed, packed = out[3], out[4]
    assert packed.filter("start = 0").count() == mixed.count()
    whole = packed.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(r["sum(length)"] % r.doc_tokens == 0 for r in whole)


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], set())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
