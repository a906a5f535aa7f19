"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding sections on their own gives other tokens at their edges than the model will see.
Here each text is encoded once. The tokens of a byte-level vocabulary spell the text
byte by byte, so their lengths give every token's place, and a merge of two sorted lists
assigns them to sections. A token that crosses a boundary counts for the section that its
first byte lies in.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINES = rb"\n"
LONG_RUN = 100_000
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)


def load_encoding(rank_file: str, split: str = SPLIT):
    """The tokenizer of a rank file, and the byte length of each id."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return TextEncoder(ranks, split), lengths


def _encoding(ranks: dict[bytes, int], split: str):
    from tiktoken import Encoding
    return Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of texts, very long runs of white space included.

    The split's search fails on a run of about a million characters. All of a run but the
    character before the next word is one piece, so long runs are merged on their own. Another
    ``split`` than the default must cut white space in the same way.
    """

    def __init__(self, ranks: dict[bytes, int], split: str):
        self.ranks, self.words = ranks, _encoding(ranks, split)

    @cached_property
    def runs(self):
        return _encoding(self.ranks, "(?s:.+)")

    def encode(self, text: str) -> list[int]:
        ids, last = [], 0
        for m in WHITE_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            end = m.end() - (m.end() < len(text))
            ids += self.words.encode_ordinary(text[last:m.start()]) + self.runs.encode_ordinary(text[m.start():end])
            last = end
        return ids + self.words.encode_ordinary(text[last:])


def section_limits(text: bytes, boundary: re.Pattern) -> np.ndarray:
    """Byte limits of the sections, each with the boundary that closes it."""
    limits = np.array([0, *(m.end() for m in boundary.finditer(text) if m.end() > m.start()), len(text)])
    return np.unique(limits)


def count_section_tokens(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                         boundary: bytes = LINES, split: str = SPLIT) -> DataFrame:
    """``(doc_id, section, start, end, n_tokens)``: one row per section of every text.

    Sections end after each match of ``boundary``, lines by default. ``start`` and ``end`` are
    bytes of the UTF-8 text. The counts of a text's sections add up to its token count. A NULL or
    empty text has one empty section without tokens. Repeated rows count each for
    themselves; other columns are ignored. ``rank_file`` must lie at the same path on every executor.
    """
    def run(batches):
        import pyarrow as pa
        encoding, lengths = load_encoding(rank_file, split)
        pattern = re.compile(boundary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, limits, counts = batch.slice(at, 500), [], []
                for text in part.column(1).to_pylist():
                    text = text or ""
                    edges = section_limits(text.encode(), pattern) if text else np.zeros(2, np.int64)
                    size = lengths[np.array(encoding.encode(text), np.int64)]
                    starts = np.cumsum(size) - size
                    counts.append(np.diff(np.searchsorted(starts, edges)))
                    limits.append(edges)
                n = np.array([len(c) for c in counts])
                numbers = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield pa.record_batch(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(numbers),
                     pa.array(np.concatenate([x[:-1] for x in limits])), pa.array(np.concatenate([x[1:] for x in limits])),
                     pa.array(np.concatenate(counts))], ["doc_id", "section", "start", "end", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, section long, start long, end long, n_tokens long")
