"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts and identifiers here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.llm import (arrays, jobs, near_duplicates, packing, private_data, quality_classifier, quality_rules,
                             repeated_passages, source_mixing, token_counts, toxicity, vector_search)
from storeledger.llm.labelled import labelled_texts

SCHEMA = "doc_id long, text string, source string, copies int, class_id string, size string"  # the last three clash
WORDS = "the of river stone green walks over under lantern quiet maple seven harbour glass wind paper".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))


def make_docs(spark, texts):
    rows = [(i if i != 3 else None, t, ["a", "b", "c", None][i % 4], 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Ordinary, copied, slightly changed, empty, missing, very long and odd texts."""
    base = [prose(i, 120) for i in range(12)]
    near = base[0].split()
    near[60] = "changed"
    return [*base, base[1], base[1], " ".join(near), None, "", " \n\t", "one word", prose(99, 20_000),
            prose(5, 60) + "\n" + base[2] + "é世 " + base[2], "ab" * 900]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(2)]) for i in range(300)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(40)]  # ties
    odd = [(None, [1.0] * 6), (2000, None), (2100, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2200, [float("inf")] * 6)]
    df = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    want = {(q, rank, i, score) for q in whole if q % 20 == 0 for rank, (score, i) in enumerate(
        ((-s, i) for s, i in sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:10]), 1)}
    found = vector_search.top_products(df, "vec_id % 20 = 0", n_pivots=8, group_queries=5, slice_rows=50)
    assert {tuple(r) for r in found.collect()} == want
    assert vector_search.top_products(df.limit(0), "true").count() == 0


def test_near_duplicates_match_brute_force(spark, texts):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    docs = make_docs(spark, texts)
    for block in (400_000, 150):  # a cluster in one block, and cut into several
        found = near_duplicates.near_duplicate_classes(docs, block_ngrams=block).collect()
        assert Counter((r.doc_id, r.n_links) for r in found) == Counter(
            (i if i != 3 else None, n) for i, n in enumerate(links))
        assert {r.doc_id: r.class_id for r in found if r.doc_id in (12, 13, 14, 15)} == {12: 1, 13: 1, 14: 0, 15: 15}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark, texts):
    docs = make_docs(spark, [prose(i, 20) for i in range(3000)])
    mixed = source_mixing.with_copies(docs)
    rows = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"),
                                       F.max("mix.target").alias("target"), F.max("mix.source_size").alias("size"))
    got = {r.source: (r.taken, r.target, r.size) for r in rows.collect()}
    # Weights 5, 2, 1, 5 share 1.5 times the whole; two sources stop at twice their size.
    assert [round(got[s][1] / got[s][2], 3) for s in ("a", "b", "c", None)] == [2.0, 1.333, 0.667, 2.0]
    assert all(abs(taken - target) <= 40 for taken, target, _ in got.values())  # two documents of 20 words
    emitted = source_mixing.mix_sources(docs)
    assert emitted.columns == docs.columns
    assert emitted.count() == mixed.agg(F.sum("mix.copies")).first()[0]
    assert source_mixing.mix_sources(make_docs(spark, texts)).count() > 0
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 5 + i * 37 % 200), f"s{i % 19}", 1, "x", "y") for i in range(600)]
    mixed = source_mixing.with_copies(spark.createDataFrame(rows, SCHEMA)).select("source", "mix.*")
    assert mixed.filter("copies > 2").count() == 0
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                         F.max("size").alias("longest")).collect():
        assert abs(r.taken - r.target) <= r.longest


@pytest.mark.parametrize(("text", "kind", "found"), [
    ("mail jo.x@mail.example.com now", "email", "jo.x@mail.example.com"),
    ("mail jo (at) mail [dot] example [dot] com now", "email", "jo (at) mail [dot] example [dot] com"),
    ("jo at mail dot example dot com", "email", "jo at mail dot example dot com"),
    ("é ｊｏ＠example．com", "email", "ｊｏ＠example．com"),
    ("host 10.0.0.255 is up", "ip", "10.0.0.255"), ("card 4111 1111 1111 1111.", "card", "4111 1111 1111 1111"),
    ("call plus one two zero two five five five zero one four seven ok", "phone",
     "plus one two zero two five five five zero one four seven"),
    ("call +1 (202) 555-0147 ok", "phone", "+1 (202) 555-0147"),
    ("call +1 415 five five five 2671 ok", "phone", "+1 415 five five five 2671"),
    ("call +1 415 five 5 five 2671 ok", "phone", "+1 415 five 5 five 2671"),
    ("card 4111 1111 1111 one one one one ok", "card", "4111 1111 1111 one one one one"),
    ("card ４111 1111 1111 1111 one of two", "card", "４111 1111 1111 1111"),
    ("mail jane.doe at example.com, or look at example.org", "email", "jane.doe at example.com"),
    ("me at jane dot doe at example dot com", "email", "jane dot doe at example dot com"),
    ("mail jane at example d\u043et com", "email", "jane at example d\u043et com")])
def test_private_data_is_found_in_place(text, kind, found):
    plain, added = private_data.private_spans(text)
    assert [(private_data.KINDS[k], text[a:b]) for a, k, b in plain + added] == [(kind, found)]


def test_long_texts_full_of_finds_or_white_space_take_no_long():
    """Both would take minutes if the work grew with the square of the text."""
    plain, added = private_data.private_spans("é９ " + "10.0.0.1 x " * 50_000 + "10.0.0.２")
    assert (len(plain), len(added)) == (50_000, 1)
    assert private_data.private_spans("one " * 200_000 + "a dot " * 200_000) == ([], [])
    assert private_data.private_spans("jo [at] x.example.com" + " " * 500_000 + "x")[1] == [(0, 0, 21)]


def test_private_data_is_masked(spark):
    docs = make_docs(spark, ["a jo@x.example.com b", None, "", "1.2.3.999 and one at the two", "c 10.0.0.1"])
    masked = private_data.mask_private_data(docs)
    assert masked.schema == docs.schema
    assert {r.text for r in masked.collect()} == {"a <email> b", None, "", "1.2.3.999 and one at the two", "c <ip>"}
    assert private_data.find_private_data(docs).filter("size(spans) > 0").count() == 2


def test_repeats_are_removed_as_by_brute_force(spark, texts):
    length = 60
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    want = Counter()
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        want[i if i != 3 else None, len(t), bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    docs = make_docs(spark, texts)
    for seed_contexts in (1000, 6):  # all seeds kept, and rarer ones sought for those of several contexts
        found = repeated_passages.remove_repeats(docs, length=length, seed_bytes=12, shard_contexts=3,
                                                 seed_contexts=seed_contexts).collect()
        assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == want
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_section_counts_add_up(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.load_encoding(path)
    docs = make_docs(spark, texts)
    found = (token_counts.count_section_tokens(docs.fillna(3, ["doc_id"]), path).groupBy("doc_id")
             .agg(F.sum("n_tokens").alias("n"), F.max("end").alias("end")).collect())
    assert {r.doc_id: (r.n, r.end) for r in found} == {
        i: (len(encoding.encode(t or "")), len((t or "").encode())) for i, t in enumerate(texts)}


@pytest.mark.parametrize("text", [" " * 150_000 + "word", "a\n" + "\n \t" * 50_000, "a" + "\n" * 120_000 + " b" + " " * 110_000])
def test_long_white_space_has_the_same_tokens(text):
    encoding, _ = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert encoding.encode(text) == encoding.words.encode_ordinary(text)
    assert encoding.words.decode(encoding.encode(text * 10)) == text * 10  # too long for the plain way


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(make_docs(spark, texts).fillna(3, ["doc_id"]), path, capacity=256).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.doc_tokens == len(ids) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    padding = sum(256 - n for n in sequences.values() if n & (n - 1))
    assert max(sequences.values()) <= 256 and padding <= 0.03 * sum(sequences.values())


def test_packing_encodes_many_words_in_one_text():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    class Counting:
        texts = 0

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            Counting.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    words = [f"Word{i},x<|endoftext|>'s" for i in range(3000)] + ["\u0130i", "e\u0301t\u00e9", "\x00\x1c", "\u00a0", "don't"]
    text = " ".join(words + words[::-1])
    encoder = packing.WordEncoder(path)
    encoder.tokenizer = Counting(encoder.tokenizer)
    data = np.frombuffer(text.encode(), np.uint8)
    ids, ends = encoder.encode(data, np.array([0, len(data)]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert ends.tolist() == [len(ids)] and Counting.texts < 1100


def test_packing_encodes_words_once_whatever_their_case_and_end_marks():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)

    def encoded(text):
        encoder, data = packing.WordEncoder(path), np.frombuffer(text.encode(), np.uint8)
        assert encoder.encode(data, np.array([0, len(data)]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
        return len(encoder.known)

    assert encoded("House house, HOUSE! house. (house) Caf\u00e9, caf\u00e9, House, house") == 7
    # Made up for the test: marks and capitals that belong to what follows or precedes them.
    for text in ["<|ENDOFTEXT|> A", "a<|endoftext|>, B.", "H\u0331 h\u0331. H\u0331", "it'S dogs' 'Ll x\u2026, 9.", "a=\u0338 A=", "!!! ,"]:
        encoded(text)


def test_words_that_polynomial_hashes_confuse_get_their_own_tokens():
    """The Thue-Morse word and its complement share every hash modulo a power of two."""
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    words = [word, word.translate({97: "b", 98: "a"})]
    data, offsets = np.frombuffer(" ".join(words).encode(), np.uint8), np.array([0, 2049])
    ids, _ = packing.WordEncoder(path).encode(data, offsets)
    assert ids.tolist() == Tokenizer.from_file(path).encode(" ".join(words), add_special_tokens=False).ids
    powers = arrays.Powers()
    first, second = arrays.span_hashes(arrays.prefix_sums(data, powers), np.array([0, 1025]), np.array([1024, 2049]), powers)
    assert first != second


def test_toxicity_finds_texts_and_sentences(spark):
    insults = ["grumblewort", "snivelpox"]  # made-up insults
    texts, labels = [], []
    for i in range(600):
        sentences = [prose(1000 * i + k, 9) + "." for k in range(6)]
        if i % 5 == 0:
            sentences[i % 6] = f"you {insults[i % 2]} of a {WORDS[i % 9]}."
        texts.append(" ".join(sentences))
        labels.append((i, int(i % 5 == 0)))
    docs = make_docs(spark, texts)
    known = spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(labelled_texts(docs, known, "toxic", "doc_id % 4 <> 2"))
    for r in toxicity.score_toxicity(docs, model).filter("doc_id % 4 = 2").collect():
        assert (r.score >= 0.3) == (r.doc_id % 5 == 0)
        assert all(insults[r.doc_id % 2] in texts[r.doc_id][s.start:s.end] for s in r.sentences)
    assert toxicity.drop_toxic(docs, model).count() == 480
    nothing = toxicity.fit_toxicity(labelled_texts(docs, known.limit(0), "toxic"))
    assert {r.score for r in toxicity.score_toxicity(make_docs(spark, [None, "", "x"]), nothing).collect()} == {0.0}


def test_quality_models_tell_junk_from_prose(spark, texts):
    good = [prose(i, 80) for i in range(400)]
    rows = [t if i % 4 else " ".join(w + "***" for w in t.split()) for i, t in enumerate(good)]
    docs = make_docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, labelled_texts(docs, labels, "quality", "doc_id % 5 <> 0"))
    scores = quality_classifier.score_quality(docs, model).filter("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 != 0) for r in scores)
    assert quality_classifier.score_quality(make_docs(spark, texts), model).filter("score between 0 and 1").count() == len(texts)
    trusted = labelled_texts(docs, labels, "quality", "quality = 1")
    ratios = quality_rules.log_ratios(quality_rules.bucket_counts(trusted), quality_rules.bucket_counts(docs))
    assert all(r.kept == (r.doc_id is None or r.doc_id % 4 != 0) for r in quality_rules.judge_quality(docs, ratios).collect())


def test_likeness_counts_every_well_rated_text(spark, tmp_path):
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat('stone ', repeat('river ', int(id % 7)), 'w', id % 90) AS text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    counts = quality_rules.bucket_counts(docs)
    want = quality_rules.judge_quality(docs, quality_rules.log_ratios(counts, counts))
    assert jobs.rule_quality(spark, str(tmp_path)).exceptAll(want).count() == 0


def test_form_counts_match_plain_python(spark, texts):
    texts = [*texts, "a b\na b\n\n \na b \n*|*\r\n" + "x y z p q r s t u " * 3, "\n", "a\n", prose(1, 9) + " " + prose(1, 9)]
    ratios = np.zeros(1 << quality_rules.BUCKET_BITS)
    found = quality_rules.judge_quality(make_docs(spark, texts), ratios).fillna(3, ["doc_id"]).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        many = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
