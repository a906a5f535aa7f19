"""Remove passages that occur more than once in a corpus, found by suffix arrays.

A passage counts as repeated if ``length`` bytes of it also start anywhere else, in the same
document or another. Sorting all suffixes of a corpus together does not scale, so text is
first dealt out such that equal strings of ``length`` bytes meet:

1. Each string of ``length`` bytes is assigned to the short seed of lowest hash within
   it. Equal strings have equal seeds, and neighbouring strings mostly share one, so a
   stretch of text becomes few (seed, context) rows.
2. Contexts that occur twice or more are repeated as a whole. That settles copies by
   counting, with combination before the shuffle.
3. Different contexts of one seed may still share strings. One of each goes to a shard,
   whose suffix array shows which strings occur twice.
4. A seed with very many different contexts, as in a notice that countless texts quote, tells
   little. Each of its strings takes the rarest seed within it instead, going by a sample of
   the contexts, and steps 2 to 4 run again on the new rows. Any sample gives the same result.
5. Where seeds stay too common after ``ROUNDS`` rounds, their contexts are spread over shards,
   each shard reports its distinct strings by hash, and a count over shards finds the rest.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import Powers, mix, prefix_sums, span_hashes, text_blocks
from .suffix_arrays import END, SEPARATOR, SHIFT, repeated_starts

LENGTH = 400
SEED_BYTES = 40
SHARD_CONTEXTS = 1000
SEED_CONTEXTS = 1000
SAMPLED_CONTEXTS = 500
ROUNDS = 4


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest hash, the leftmost if several, in every window of ``width``."""
    place, size = np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        right = hashes[step:] < hashes[:-step]
        place = np.where(right, place[step:], place[:-step])
        hashes = np.where(right, hashes[step:], hashes[:-step])
        size += step
    return place


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, seed_bytes: int, powers: Powers,
               ranks=lambda seeds: seeds):
    """``(seed, context, text, start, n)``: runs of ``n`` neighbouring strings that share a seed.

    A string's seed is the one of lowest rank within it; ``ranks`` gives the ranks of hashes.
    """
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 5
    sums = prefix_sums(data, powers)
    at = np.arange(len(data) - seed_bytes + 1)
    seeds = span_hashes(sums, at, at + seed_bytes, powers)
    place = _lowest(ranks(seeds), length - seed_bytes + 1)
    starts = np.arange(len(place))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    whole = starts + length <= offsets[text + 1]
    starts, place, text = starts[whole], place[whole], text[whole]
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    starts, place, text = starts[first], place[first], text[first]
    context = mix(span_hashes(sums, starts, starts + counts + length - 1, powers) + (place - starts).astype(np.uint64))
    return seeds[place].astype(np.int64), context.astype(np.int64), text, starts - offsets[text], counts


def _stretch_rows(length: int, seed_bytes: int):
    def run(batches):
        import pyarrow as pa
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                seed, context, text, start, n = _stretches(data, offsets, length, seed_bytes, powers)
                own = pa.array(first + text)
                yield pa.record_batch(
                    [batch.column("hash").take(own), batch.column("pick").take(own), pa.array(seed), pa.array(context),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["hash", "pick", "seed", "context", "start", "n"])
    return run


def _cut_contexts(length: int, fields: list[str]):
    """The bytes of each wanted context of a text, with ``fields`` of what is wanted."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            wanted = batch.column("wanted")
            owner = np.repeat(np.arange(len(wanted)), np.asarray(wanted.value_lengths()))
            rows = wanted.flatten()
            texts, pieces = {}, []
            for i, start, n in zip(owner.tolist(), rows.field("start").to_pylist(), rows.field("n").to_pylist(),
                                   strict=True):
                if i not in texts:
                    texts = {i: batch.column("text")[i].as_py().encode()}
                pieces.append(texts[i][start:start + n + length - 1])
            own = pa.array(owner)
            yield pa.record_batch([batch.column("hash").take(own), batch.column("pick").take(own),
                                   *(rows.field(f) for f in ("start", "n", *fields)), pa.array(pieces, pa.binary())],
                                  ["hash", "pick", "start", "n", *fields, "bytes"])
    return run


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings end to end, and their limits."""
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


def _common_seeds(seed_bytes: int):
    """For one seed, the other seeds that occur in several of its sampled contexts, and in how many."""
    powers = Powers()

    def run(key, table):
        import pyarrow as pa
        data, offsets = _joined(table.column("bytes").to_pylist())
        at = np.arange(len(data) - seed_bytes + 1)
        owner = np.searchsorted(offsets, at, "right") - 1
        at, owner = at[at + seed_bytes <= offsets[owner + 1]], owner[at + seed_bytes <= offsets[owner + 1]]
        seeds = span_hashes(prefix_sums(data, powers), at, at + seed_bytes, powers)
        order = np.lexsort((owner, seeds))
        seeds, owner = seeds[order], owner[order]
        new = np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])])
        seeds, contexts = np.unique(seeds[new], return_counts=True)
        seeds, contexts = seeds[contexts > 1], contexts[contexts > 1]
        return pa.table([pa.array([key[0].as_py()]), pa.array([seeds.astype(np.int64)], pa.list_(pa.int64())),
                         pa.array([contexts], pa.list_(pa.int64()))], ["seed", "seeds", "found"])
    return run


def _rarer_seeds(length: int, seed_bytes: int):
    """Stretches of one seed's contexts by the rarest seed of each string."""
    powers = Powers()

    def run(key, table, common):
        import pyarrow as pa
        known, found = (common.column(c).combine_chunks().flatten().to_numpy() for c in ("seeds", "found"))
        known = known.astype(np.uint64)

        def ranks(seeds):
            if not len(known):
                return seeds
            at = np.minimum(np.searchsorted(known, seeds), len(known) - 1)
            times = np.where(known[at] == seeds, np.minimum(found[at], 1023), 1).astype(np.uint64)
            return (times << np.uint64(54)) | (seeds >> np.uint64(10))

        seed, context, own, start, n = _stretches(*_joined(table.column("bytes").to_pylist()), length, seed_bytes,
                                                  powers, ranks)
        seed = mix(seed.astype(np.uint64) + np.uint64(key[0].as_py() % (1 << 64))).astype(np.int64)
        start = np.asarray(table.column("start"))[own] + start
        return pa.table([table.column("hash").take(pa.array(own)), table.column("pick").take(pa.array(own)), pa.array(seed),
                         pa.array(context), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                        ["hash", "pick", "seed", "context", "start", "n"])
    return run


def _search_shard(length: int):
    """Strings of a shard's contexts that occur twice in it, as runs, and those to be counted further."""
    powers = Powers()

    def run(table):
        import pyarrow as pa
        pieces = table.column("bytes").to_pylist()
        text = np.frombuffer(b"\xff".join([*pieces, b""])[:-1] + b"\xfe", np.uint8) + np.uint8(SHIFT)
        assert text[-1] == END and (len(pieces) < 2 or text[len(pieces[0])] == SEPARATOR)
        n = np.asarray(table.column("n")).astype(np.int64)
        begin = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        group = repeated_starts(text, length, powers)[begin[row] + within]
        single, spread = (np.asarray(table.column(c)) for c in ("single", "spread"))
        # Neighbouring repeated strings of a context become one run.
        hit = np.flatnonzero((group >= 0) & single[row])
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (row[hit][1:] != row[hit][:-1])
        first = np.flatnonzero(new)
        run_row, run_start, run_n = row[hit[first]], within[hit[first]], np.diff(np.append(first, len(hit)))
        # Of seeds spread over shards, every string is reported once.
        wide = np.flatnonzero(spread[row])
        _, once = np.unique(np.where(group[wide] >= 0, group[wide], -1 - wide), return_index=True)
        once = wide[once]
        hashes = span_hashes(prefix_sums(text, powers), begin[row[once]] + within[once],
                             begin[row[once]] + within[once] + length, powers).astype(np.int64)
        rows = pa.array(np.concatenate([run_row, row[once]]))
        start = np.asarray(table.column("start"))[np.concatenate([run_row, row[once]])]
        return pa.table([table.column("hash").take(rows), table.column("pick").take(rows),
                         pa.array((start + np.concatenate([run_start, within[once]])).astype(np.int32)),
                         pa.array(np.concatenate([run_n, np.ones(len(once), np.int64)]).astype(np.int32)),
                         pa.concat_arrays([pa.nulls(len(run_row), pa.int64()), pa.array(hashes)])],
                        ["hash", "pick", "start", "n", "string"])
    return run


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                 seed_bytes: int = SEED_BYTES, shard_contexts: int = SHARD_CONTEXTS,
                 seed_contexts: int = SEED_CONTEXTS) -> DataFrame:
    """``(hash, pick, start, n)``: runs of ``n`` strings of ``length`` bytes that also start elsewhere.

    ``hash`` and ``pick`` are the 64-bit hashes of the row's text and id.
    """
    spark = docs.sparkSession
    texts = _keyed(docs, id_column, text_column)
    stretches, repeats = texts.mapInArrow(_stretch_rows(length, seed_bytes), STRETCHES), []
    for left in reversed(range(ROUNDS)):
        stretches = _stored(stretches, "stretches")
        contexts = stretches.groupBy("seed", "context").agg(F.count(F.lit(1)).alias("copies"))
        seeds = (contexts.groupBy("seed").agg(F.count(F.lit(1)).alias("contexts"), F.max("copies").alias("most"))
                 .filter("contexts > 1 or most > 1"))
        contexts = _stored(contexts.join(seeds.drop("most"), "seed").filter("contexts > 1 or copies > 1"), "contexts")
        candidates = _stored(stretches.join(contexts, ["seed", "context"]), "candidates")
        repeats.append(candidates.filter("copies > 1").select("hash", "pick", "start", "n"))

        common = F.col("contexts") > (seed_contexts if left else float("inf"))
        n_searched, n_common = contexts.filter("contexts > 1").agg(F.count_if(~common), F.count_if(common)).first()
        if n_searched:
            n_shards = -(-n_searched // shard_contexts)
            part = F.pmod("context", F.ceil(F.col("contexts") / seed_contexts))
            searched = _with_bytes(texts, candidates.filter(~common), length, {
                "single": F.col("copies") == 1, "spread": F.col("contexts") > seed_contexts,
                "shard": F.pmod(F.xxhash64("seed", part), F.lit(n_shards)).cast("int")})
            found = _stored(searched.groupBy("shard").applyInArrow(
                _search_shard(length), "hash long, pick long, start int, n int, string long"), "repeats")
            strings = found.filter("string is not null")
            shared = strings.groupBy("string").agg(F.count(F.lit(1)).alias("shards")).filter("shards > 1").select("string")
            repeats += [found.filter("string is null").drop("string"),
                        strings.join(shared, "string").select("hash", "pick", "start", "n")]
        if not n_common:
            break
        parts = F.ceil(F.col("contexts") / seed_contexts).cast("int")
        crowd = _stored(_with_bytes(texts, candidates.filter(common), length, {
            "seed": F.col("seed"), "parts": parts, "part": F.pmod("context", parts).cast("int"),
            "sampled": F.pmod(F.xxhash64("context"), F.ceil(F.col("contexts") / SAMPLED_CONTEXTS)) == 0}), "crowd")
        others = (crowd.filter("sampled").groupBy("seed")
                  .applyInArrow(_common_seeds(seed_bytes), "seed long, seeds array<long>, found array<long>")
                  .join(crowd.groupBy("seed").agg(F.max("parts").alias("parts")), "seed")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
        stretches = (crowd.groupBy("seed", "part").cogroup(others.groupBy("seed", "part"))
                     .applyInArrow(_rarer_seeds(length, seed_bytes), STRETCHES))
    return reduce(DataFrame.union, repeats)


STRETCHES = "hash long, pick long, seed long, context long, start int, n int"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_bytes(texts: DataFrame, candidates: DataFrame, length: int, fields: dict[str, Column]) -> DataFrame:
    """One row for each different context with more than one beside it, its bytes and ``fields``."""
    wanted = (candidates.filter("contexts > 1").groupBy("seed", "context", "contexts", "copies")
              .agg(F.min(F.struct("hash", "pick", "start", "n")).alias("one"))
              .select("one.hash", "one.pick", F.struct(
                  "one.start", "one.n", *[c.alias(name) for name, c in fields.items()]).alias("one")))
    kinds = wanted.schema["one"].dataType
    wanted = wanted.groupBy("hash", "pick").agg(F.collect_list("one").alias("wanted"))  # a text's own rows
    return (texts.join(wanted, ["hash", "pick"]).dropDuplicates(["hash", "pick"]).select("hash", "pick", "text", "wanted")
            .mapInArrow(_cut_contexts(length, list(fields)), ", ".join(
                ["hash long", "pick long", *(f"{f.name} {f.dataType.simpleString()}" for f in kinds), "bytes binary"])))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("hash"),
                       F.xxhash64(F.col(id_column)).alias("pick"), text.alias("text"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                   **options) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs``.

    ``spans`` are the removed byte ranges ``(start, end)``: every byte of the UTF-8 text that
    lies in a repeated string of ``length`` bytes. ``kept`` is what remains. All occurrences go,
    the first included. NULL texts count as empty; texts shorter than ``length`` stay whole. Rows that
    repeat in id and text get the same result. Other columns are ignored.
    """
    texts = _keyed(docs, id_column, text_column)
    repeats = (find_repeats(docs, id_column, text_column, length, **options).groupBy("hash", "pick")
               .agg(F.collect_list(F.struct("start", "n")).alias("runs")))

    def run(batches):
        import pyarrow as pa
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                text, merged = text.encode(), []
                for start, end in sorted((r["start"], r["start"] + r["n"] + length - 1) for r in runs or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                limits = [0, *(x for pair in merged for x in pair), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(limits[::2], limits[1::2], strict=True)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)),
                                   pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return texts.join(repeats, ["hash", "pick"], "left").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
