"""The corpus jobs over small tables with odd rows, against plain Python. All texts are made up."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from storeledger.llm import jobs

from .test_corpus_operators import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONTACTS = ["write to ann@example.com, b.b+c@mail.example.org or ann@example", "hosts 10.0.0.1, 10.0.0.256 and 1.2.3.4.5",
            "cards 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +44 (0)20 7946 0958 or +1 23 é +1 415 555 2671"]
TEXTS = [*(prose(i, 90) for i in range(8)), prose(1, 90), prose(2, 80) + " é世 " + prose(2, 90), *CONTACTS,
         " ".join(CONTACTS), None, "", " \n\t", "word", prose(9, 9000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, ["a", "b", None][i % 3], "en") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(3)\
        .write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(0, len(TEXTS), 2)], "doc_id long, quality int, toxic int")\
        .write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_finds(text):
    """``(start, order, kind, end)`` of the personal data that is written without disguise."""
    def digits(found):
        return re.sub("[^0-9]", "", found)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), order, kind, m.end()) for order, (kind, pattern, good) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if good(m.group()))


def test_personal_data(spark, folder):
    found = {r.doc_id: r for r in jobs.personal_data(spark, folder).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        want, row = plain_finds(text or ""), found[i]
        counts = Counter(kind for _, _, kind, _ in want)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in want]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_unrepeated_text(spark, folder):
    data, width = [(t or "").encode() for t in TEXTS], 400
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    want = set()
    for doc, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        want.add((doc, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert any(n for _, _, n, _, _ in want)
    assert {tuple(r) for r in jobs.unrepeated_text(spark, folder).collect()} == want


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]
    rows = jobs.packed_sequences(spark, folder).collect()
    for r in rows:
        piece = b"".join(x.to_bytes(4, "little") for x in ids[r.doc_id][r.start:r.start + r.length])
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece), len(ids[r.doc_id])) and r.offset + r.length <= 4096
    assert sum(r.length for r in rows) == sum(map(len, ids))


def test_mixed_sources(spark, folder):
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    rows = jobs.mixed_sources(spark, folder).collect()
    assert sorted((r.doc_id, r["size"], r.source_size) for r in rows) == [
        (i, n, sum(sizes[i % 3::3])) for i, n in enumerate(sizes)]
    assert all(r.taken in (0, r["size"], 2 * r["size"]) and 0 <= r.target <= 2 * r.source_size for r in rows)
    assert sum({r.doc_id % 3: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes))


@pytest.mark.parametrize(("job", "parts", "part"), [(jobs.document_quality, 5, 0), (jobs.document_toxicity, 4, 2)])
def test_scores_and_held_out_documents(spark, folder, job, parts, part):
    rows = job(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in rows) == [
        (i, zlib.crc32(str(i).encode()) % parts == part) for i in range(len(TEXTS))]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
