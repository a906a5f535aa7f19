"""Pack tokenized documents into training sequences by harmonic classes.

A piece of up to ``capacity / k`` tokens is of class k, and k pieces of a class make one
sequence. Documents longer than a sequence fill whole sequences first. A remainder that
would leave much of its place empty is cut: its front fills the place of the next class
exactly and the rest is classed again. Each task fills its own sequences, so no rows are
shuffled. At its end the pieces still waiting are laid end to end; the last of them fill
sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import spans_column, text_blocks, word_spans

CAPACITY = 4096
END_ID = 2
LEAST_FILL = 0.98
CACHED_WORDS = 1_000_000
WORDS_TOGETHER = 1000
BLOCK_BYTES = 1 << 22
# Contractions, letters, single digits and runs of marks: the pre-tokenizer of CLIP.
LETTERS_OR_MARKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTES = np.arange(256)
CAPITALS = (BYTES >= 65) & (BYTES <= 90)
PLAIN = CAPITALS | (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 48) & (BYTES <= 57)
MARKS = (BYTES > 32) & (BYTES < 127) & ~PLAIN


def _never_lengthens(settings: dict) -> bool:
    """Whether a tokenizer's tokens never hold more characters than the ASCII text they stand for."""
    model, normalizer = settings["model"], settings["normalizer"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (model["type"] == "BPE" and not any(model.get(k) for k in ("unk_token", "continuing_subword_prefix", "byte_fallback"))
            and all(s["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
                    or s["type"] == "Replace" and len(s["content"]) <= 1 for s in steps))


def _folds_words(settings: dict) -> bool:
    """Whether a tokenizer ignores case and parts a word from the marks at its end."""
    normalizer, splitter = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer])
    split, *rest = splitter.get("pretokenizers", [splitter])
    return (any(s.get("type") == "Lowercase" for s in steps)
            and all(s["type"] in ("NFC", "Lowercase") or s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} for s in steps)
            and split.get("type") == "Split" and split["pattern"] == {"Regex": LETTERS_OR_MARKS}
            and split["behavior"] == "Removed" and split["invert"]
            and rest and all(s["type"] == "ByteLevel" and not s["use_regex"] and not s["add_prefix_space"] for s in rest))


def _part_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
    """The words, with the ASCII marks that follow a word's last letter or digit as words of their own."""
    if not len(starts):
        return starts, ends, owner
    cut = np.maximum.accumulate(np.where(MARKS[data], 0, np.arange(1, len(data) + 1)))[ends - 1]
    word = np.flatnonzero((cut > starts) & (cut < ends))
    word = word[PLAIN[data[cut[word] - 1]]]
    return np.insert(starts, word + 1, cut[word]), np.insert(ends, word, cut[word]), np.insert(owner, word, owner[word])


class WordEncoder:
    """Token ids of texts, by encoding each distinct word once.

    Right for tokenizers that split at white space and drop it, so that a text's ids are
    those of its words in turn. At most ``CACHED_WORDS`` words are remembered at a time.
    Where the tokenizer makes no difference between ``House,`` and ``house`` with ``,`` after it,
    only the latter two are encoded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        suffix = settings["model"].get("end_of_word_suffix") or ""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(suffix))
        self.measurable, self.folds = _never_lengthens(settings), _folds_words(settings)
        self.added = [t["content"].lower().encode() for t in settings["added_tokens"]]
        self.forget()

    def forget(self) -> None:
        import pyarrow as pa
        self.known = pa.array([], pa.large_binary())
        self.limits, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words encoded as one text, and the number of each word's ids.

        No token is longer than what it stands for. So if all of them together are as long as all
        words, each word's tokens are as long as the word, which tells where they end. Otherwise
        there is no result. Words outside ASCII are measured in the form that the tokenizer gives them.
        """
        text, lengths = " ".join(words), [len(w) for w in words]
        if not text.isascii():
            if not self.folds or text.split() != words:
                return None
            lengths = [len(w.encode()) for w in self.tokenizer.normalizer.normalize_str(text).split(" ")]
            if len(lengths) != len(words):
                return None
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends, reached = np.cumsum(lengths), np.cumsum(self.sizes[ids])
        last = np.searchsorted(reached, ends)
        if not len(ids) or reached[-1] != ends[-1] or (reached[last] != ends).any():
            return None
        return ids, np.diff(last, prepend=-1)

    def _codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in turn, and their number for each word."""
        together = self._together(words) if self.measurable else None
        if together:
            return together
        codes = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for c in codes for i in c], np.uint32), np.array([len(c) for c in codes], np.int64)

    def learn(self, words) -> np.ndarray:
        """Add an Arrow column of new words and return their numbers."""
        import pyarrow as pa
        import pyarrow.compute as pc
        texts, ids, counts = words.cast(pa.large_string()), [self.ids], []
        plain = np.asarray(pc.string_is_ascii(texts))
        order = np.argsort(~plain, kind="stable")  # the ASCII words first
        texts = texts.take(pa.array(order))
        limits = [*range(0, plain.sum(), WORDS_TOGETHER), *range(plain.sum(), len(texts), WORDS_TOGETHER), len(texts)]
        for first, last in pairwise(limits):
            codes = self._codes(texts.slice(first, last - first).to_pylist())
            ids.append(codes[0])
            counts.append(codes[1])
        numbers = np.empty(len(order), np.int64)
        numbers[order] = len(self.known) + np.arange(len(order))
        self.known = pa.concat_arrays([self.known, texts.cast(pa.large_binary())])
        self.limits = np.concatenate([self.limits, self.limits[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate(ids)
        return numbers

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each text's ids end."""
        import pyarrow.compute as pc
        starts, ends, owner = word_spans(data, offsets)
        if self.folds:
            lower = data.tobytes().lower()
            if not any(token in lower for token in self.added):  # these are found before case and marks count
                # A capital before a character outside ASCII may merge with it, so it stays.
                folded = CAPITALS[data] & np.append(data[1:] < 128, True)
                data = np.where(folded, np.frombuffer(lower, np.uint8), data)
                starts, ends, owner = _part_marks(data, starts, ends, owner)
        words = spans_column(data, starts, ends).dictionary_encode()
        distinct = words.dictionary
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.forget()
        number = pc.fill_null(pc.index_in(distinct, self.known), -1).to_numpy().astype(np.int64)
        new = number < 0
        if new.any():
            number[new] = self.learn(distinct.filter(new))
        word = number[np.asarray(words.indices)]
        lengths = self.limits[word + 1] - self.limits[word]
        total = np.cumsum(lengths)
        place = np.repeat(self.limits[word] - total + lengths, lengths)
        ids = self.ids[place + np.arange(len(place))]
        total = np.concatenate([[0], total])
        return ids, total[np.searchsorted(owner, np.arange(len(offsets) - 1), "right")]


def cut(length: int, capacity: int = CAPACITY, least_fill: float = LEAST_FILL) -> list[tuple[int, int]]:
    """``(class, length)`` of the pieces of a document: ``class`` pieces fill one sequence."""
    pieces = [(1, capacity)] * (length // capacity)
    left = length % capacity
    while left:
        k = capacity // left
        if k * left >= least_fill * capacity:
            return [*pieces, (k, left)]
        pieces.append((k + 1, capacity // (k + 1)))
        left -= capacity // (k + 1)
    return pieces


def _pack(path: str, capacity: int, end_id: int, least_fill: float):
    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        sequence = TaskContext.get().partitionId() << 33
        encoder, waiting, out = WordEncoder(path), {}, []

        def close(pieces: list) -> None:
            nonlocal sequence
            at = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids), ids.tobytes(), total, sequence, at))
                at += len(ids)
            sequence += 1

        def rows():
            columns = list(zip(*out, strict=True)) or [[]] * 7
            out.clear()
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            for first, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, ends = encoder.encode(data, offsets)
                docs = batch.column(0).slice(first, len(ends)).to_pylist()
                for doc, a, b in zip(docs, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    own, start = np.append(ids[a:b], np.uint32(end_id)), 0
                    for k, length in cut(len(own), capacity, least_fill):
                        pieces = waiting.setdefault(k, [])
                        pieces.append((doc, start, own[start:start + length], len(own)))
                        start += length
                        if len(pieces) == k:
                            close(waiting.pop(k))
                if out:
                    yield rows()
        rest = [p for k in sorted(waiting) for p in waiting[k]]
        left = sum(len(p[2]) for p in rest)
        rest.reverse()
        while left:
            room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
            left, pieces = left - room, []
            while room:
                doc, start, ids, total = rest.pop()
                if len(ids) > room:
                    rest.append((doc, start + room, ids[room:], total))
                pieces.append((doc, start, ids[:room], total))
                room -= len(pieces[-1][2])
            close(pieces)
        yield rows()
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID, least_fill: float = LEAST_FILL) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's tokens as little-endian unsigned 32-bit numbers. A document is its
    text's ids and then ``end_id``; NULL and empty texts are ``end_id`` alone. ``start`` counts
    the document's ids before the piece, ``offset`` the sequence's. Repeated rows are packed
    each for itself. ``capacity`` must be a power of two. ``tokenizer_file`` must lie at the same path
    on every executor. See ``WordEncoder`` for the tokenizers that fit. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        _pack(tokenizer_file, capacity, end_id, least_fill),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
