"""Repeated lines, resampling and source comparison against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from storeledger.llm import jobs, repeated_lines, target_resampling
from storeledger.llm.source_divergence import source_divergence

from .test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n long, line string, weight long"  # the last three clash


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Texts with shared lines, some repeated, empty, missing or very long; NULL ids, languages and sources."""
    shared = "  All Rights reserved É world\t"
    texts = [prose(i, 30) + "\n" + (shared if i % 3 else shared.lower().strip()) + "\n" + prose(i // 2, 12) for i in range(40)]
    texts += [None, "", "\n", " \n\n", "short\nshort", shared, prose(1, 30_000), "ALL RIGHTS RESERVED É WORLD\n", "x\ny" * 900,
              "İstanbul straße 世界 line", "i̇stanbul straße 世界 line", "a\rb c\n" * 30]
    made = [(i, t, ["en", "de", None][i % 3], ["a", "b", "", None, "é"][i % 5], 1, "x", 2) for i, t in enumerate(texts)]
    made += [(None, texts[0], "fr", "alone", 1, "x", 2), (None, texts[2], "en", "a", 1, "x", 2), made[5], made[5]]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize(("least_characters", "least_documents"), [(10, 2), (1, 4)])
def test_repeated_lines_go_but_in_the_first_document(docs, rows, least_characters, least_documents):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(math.inf if r[0] is None else r[0])
    want = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_characters or len(holders[key(x)]) < least_documents
                or min(holders[key(x)]) == (math.inf if r[0] is None else r[0])]
        want[r[0], len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    found = repeated_lines.drop_repeated_lines(docs, least_characters=least_characters, least_documents=least_documents)
    assert Counter(map(tuple, found.collect())) == want
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def grams(text: str | None, most: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most", [1, 3])
def test_resampling_draws_by_likeness_to_the_target(spark, docs, rows, most):
    target = spark.createDataFrame([(prose(i, 25).upper(),) for i in range(0, 40, 7)] + [(None,), ("",)], "text string")
    s, t = Counter(), Counter()
    for r in rows:
        s.update(grams(r[1], most))
    for r in target.collect():
        t.update(grams(r.text, most))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    want = []
    for r in rows:
        noise = int(hashlib.sha256(f"7:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in grams(r[1], most))
        want.append((r[0], len(grams(r[1], 1)), len(grams(r[1], most)), weight,
                     weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    found = target_resampling.resample_documents(docs, target, percent=25, most_words=most, buckets=500, seed=7).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(want)
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) * 25 // 100 + 1))
    assert [tuple(r)[:5] for r in drawn] == able[:len(drawn)]
    assert target_resampling.resample_documents(docs.limit(0), target).count() == 0
    assert target_resampling.resample_documents(docs, target.limit(0)).count() == len(rows)


def test_sources_are_compared_exactly(docs, rows):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r[1] or ""))
        counts[r[2] or "", r[3] or ""].update(terms)
        spread[r[2] or ""].update(set(terms))
    want = set()
    for lang, found in spread.items():
        kept = [t for t, n in found.items() if n >= 5]
        sources = [s for x, s in counts if x == lang]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])
            want |= {(lang, s, part, item.decode(), -value, rank) for part, ranked in (("pair", pairs), ("term", terms[:7]))
                     for rank, (value, item) in enumerate(ranked, 1)}
    for shard_rows in (500_000, 20):  # one shard a language, and many
        found = source_divergence(docs, least_documents=5, top_terms=7, shard_rows=shard_rows).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert source_divergence(docs.limit(0)).count() == 0
    nothing_kept = source_divergence(docs, least_documents=10**6).collect()
    assert {(r.part, r.value) for r in nothing_kept} == {("pair", 0)}


def test_jobs_give_digests_of_the_kept_lines(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("text").limit(9).write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = repeated_lines.drop_repeated_lines(docs).collect()
    want = Counter((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.kept.encode()).hexdigest()) for r in kept)
    assert Counter(map(tuple, jobs.unrepeated_lines(spark, str(tmp_path)).collect())) == want
    assert jobs.resampled_documents(spark, str(tmp_path)).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert jobs.source_divergence(spark, str(tmp_path)).columns == ["lang", "source", "part", "item", "value", "rank"]
