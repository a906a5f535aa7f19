"""One JSON document of any size as a table, read by many tasks.

Spark's text reader deals the document out in splits, cut at commas. Whether a split starts
within a string, and in which column or record, depends on all text before it. So a first pass
sums up each split for both cases, inside a string and outside; the sums are chained in order,
and a second pass parses every split from its true start. Only one short row per split is gathered,
and the rest of a string that a split starts within.
"""

from __future__ import annotations

import json
import re
import sys
from itertools import groupby

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of this module

BLOCK_CHARACTERS = 1 << 20
STRING = re.compile(r'"(?:[^"\\]|\\.)*+"', re.S)
STRING_END = re.compile(r'(?:[^"\\]|\\.)*+"', re.S)
OPENED = re.compile(r'("(?:[^"\\]|\\.)*+")(\s*:\s*\{)?', re.S)


def _scan(text: str, inside: bool) -> tuple[bool, int, int, str | None]:
    """Whether ``text`` ends within a string, its change of depth, the objects it opens and the last one's name."""
    if inside:
        end = STRING_END.match(text)
        if not end:
            return True, 0, 0, None
        text = text[end.end():]
    bare, open_string, _ = STRING.sub("", text).partition('"')
    name = None
    if re.search(r":\s*\{", bare):
        for found in OPENED.finditer(text):
            name = found[1] if found[2] else name
    depth = sum(map(bare.count, "{[")) - sum(map(bare.count, "}]"))
    return bool(open_string), depth, bare.count("{"), name


class Place:
    """Where in the document a piece of text starts: depth, records before it, and the open column."""

    def __init__(self, inside=False, depth=0, records=0, column=None):
        self.inside, self.depth, self.records, self.column = inside, depth, records, column

    def after(self, inside: bool, depth: int, records: int, name: str | None) -> Place:
        return Place(inside, self.depth + depth, self.records + records, name or self.column)


def _splits(batches):
    """Runs of text pieces of one split: its key and an iterator over lists of pieces."""
    def pieces():
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            texts = iter(batch.column(3).to_pylist())
            for key, rows in groupby(keys):
                yield key, [next(texts) for _ in rows]
    for key, lists in groupby(pieces(), lambda x: x[0]):
        yield key, (texts for _, texts in lists)


def _survey(batches):
    """Each split's effect on the place, if it starts outside and if it starts within a string.

    ``own`` is whether it has a comma outside strings in the second case, see ``_heads``.
    """
    import pyarrow as pa
    for (file, start, file_size), lists in _splits(batches):
        places, inside, own, size, form = [Place(), Place(inside=True)], True, False, 0, None
        for texts in lists:
            form = form or texts[0].lstrip()[:1]
            size += sum(len(t.encode()) + 1 for t in texts)
            places = [p.after(*_scan(",".join(texts), p.inside)) for p in places]
            for text in texts:
                if not inside:
                    own = True
                    break
                inside = _scan(text, True)[0]
        yield pa.record_batch([[json.dumps({
            "file": file, "start": start, "file_size": file_size, "size": size, "form": form, "own": own,
            "places": [{"inside": p.inside, "depth": p.depth, "records": p.records, "name": p.column} for p in places]})]],
            ["survey"])


def _heads(batches):
    """The text of splits that start within a string, up to their first comma outside strings.

    Between two such commas a document opens at most three strings: a column's name, a row's
    label and a value. Where more follow, it is broken, and the text could be of any length.
    """
    import pyarrow as pa
    for (file, start, _), lists in _splits(batches):
        head, inside, ended = [], True, 0
        for text in (t for texts in lists for t in texts):
            if inside:
                head.append(text)
                ended += bool(STRING_END.match(text))
                inside = _scan(text, True)[0]
                if ended > 3:
                    raise ValueError("no valid JSON document: a comma or quotation mark is missing")
        yield pa.record_batch([[file], [start], [",".join(head)]], ["file", "start", "head"])


def _within_strings(surveys: list[dict]) -> list[int]:
    """The splits that start within a string."""
    place, found = Place(), []
    for survey in sorted(surveys, key=lambda s: s["start"]):
        if place.inside:
            found.append(survey["start"])
        place = place.after(**survey["places"][place.inside])
    if place.inside:
        raise ValueError("no valid JSON document: it ends within a string")
    return found


def _starts(surveys: list[dict], heads: dict[int, str]) -> dict[int, tuple[Place, str, bool]]:
    """Per split with text of its own: its place, what ends its last string, and whether it is the last."""
    if sum(s["size"] for s in surveys) != surveys[0]["file_size"] + 1:
        raise ValueError("no valid JSON document: it ends with a comma")
    place, starts = Place(), {}
    for survey in sorted(surveys, key=lambda s: s["start"]):
        if place.inside:  # its first text belongs to a string, and so to the split, before
            starts[next(reversed(starts))][1].append("," + heads[survey["start"]])
        if survey["own"] or not place.inside:
            starts[survey["start"]] = (place, [])
        place = place.after(**survey["places"][place.inside])
    last = next(reversed(starts))
    return {start: (place, "".join(tail), start == last) for start, (place, tail) in starts.items()}


def _parse(text: str, place: Place, form: str, last: bool):
    """``(row, column, value)`` of a stretch between two commas of the document, and the place after it.

    The stretch is made a document of its own by what surrounds it, with stand-ins beside the
    commas, so that all that is no JSON fails here.
    """
    after = place.after(*_scan(text, False))
    first = place.depth == 0 and not place.records and place.column is None
    if (place.depth not in (1, 2) and not first) or after.depth not in ((0,) if last else (1, 2)) or after.inside:
        raise ValueError("no valid JSON document of columns or records")
    by_column = form == "{"
    opening = "" if first else {(True, 1): '{"":{},', (True, 2): '{"":{"":0,', (False, 1): "[{},", (False, 2): '[{"":0,'}[
        by_column, place.depth]
    closing = "" if last else {(True, 1): ',"":{}}', (True, 2): ',"":0}}', (False, 1): ",{}]", (False, 2): ',"":0}]'}[
        by_column, after.depth]

    def no_number(name):
        raise ValueError(f"{name} is no JSON")

    parts = json.loads(opening + text + closing, object_pairs_hook=tuple, parse_int=str, parse_float=str,
                       parse_constant=no_number)
    if not isinstance(parts, tuple if by_column else list):
        raise ValueError("no document of columns or records")
    parts = [list(p) if by_column else [None, p] for p in parts]
    if any(not isinstance(cells, tuple) for _, cells in parts):
        raise ValueError("a column or record is no object")
    record = place.records - (place.depth == 2)
    if opening and place.depth == 2:
        parts[0] = [json.loads(place.column) if by_column else None, parts[0][1][1:]]
    elif opening:
        parts = parts[1:]
    if closing and after.depth == 2:
        parts[-1][1] = parts[-1][1][:-1]
    elif closing:
        parts = parts[:-1]
    cells = []
    for i, (column, values) in enumerate(parts):
        for name, value in values:
            if isinstance(value, (tuple, list)):
                raise ValueError("a value is no text, number or null")
            value = {True: "true", False: "false"}[value] if isinstance(value, bool) else value
            cells.append((name, column, value) if by_column else (str(record + i), name, value))
    return cells, after


def _read_cells(starts: dict, forms: dict):
    def run(batches):
        import pyarrow as pa

        def rows(file, cells):
            row, column, value = zip(*cells, strict=True) if cells else ((), (), ())
            return pa.record_batch([pa.array([file] * len(row), pa.string()), pa.array(row, pa.string()),
                                    pa.array(column, pa.string()), pa.array(value, pa.string())],
                                   ["document", "row", "column", "value"])

        for (file, start, _), lists in _splits(batches):
            if start not in starts[file]:
                continue
            place, tail, last = starts[file][start]
            waiting, size, inside = [], 0, False
            for text in (t for texts in lists for t in texts):
                if place.inside:
                    place = place.after(*_scan(text, True))
                    continue
                if size > BLOCK_CHARACTERS and not inside:
                    cells, place = _parse(",".join(waiting), place, forms[file], False)
                    yield rows(file, cells)
                    waiting, size = [], 0
                waiting.append(text)
                size += len(text)
                inside = _scan(text, inside)[0] if "\\" in text else inside ^ bool(text.count('"') & 1)
            if waiting:
                cells, _ = _parse(",".join(waiting) + tail, place, forms[file], last)
                yield rows(file, cells)
    return run


def read_large_json(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """One row per record of the JSON documents at ``path``, with ``columns``, ``document`` and ``row``.

    A document is column-oriented, ``{column: {row: value}}``, or a record array,
    ``[{column: value}, ...]``. Values come as text and belong together by row label or place in
    the array; null and absent ones are NULL. A document that is no valid JSON fails the job,
    as do values that are objects or arrays. Splits have ``spark.sql.files.maxPartitionBytes``;
    a task holds about a million characters at a time, or the longest value.
    """
    pieces = spark.read.option("lineSep", ",").text(path).select(
        *[F.col(f"_metadata.{c}") for c in ("file_path", "file_block_start", "file_size")], "value")
    by_file: dict[str, list] = {}
    for row in pieces.mapInArrow(_survey, "survey string").collect():
        survey = json.loads(row.survey)
        by_file.setdefault(survey["file"], []).append(survey)
    within = {file: _within_strings(surveys) for file, surveys in by_file.items()}
    heads: dict[str, dict[int, str]] = {file: {} for file in by_file}
    if any(within.values()):
        places = [F.struct(F.lit(file).alias("file_path"), F.lit(start).cast("long").alias("file_block_start"))
                  for file, found in within.items() for start in found]
        cut = pieces.filter(F.struct("file_path", "file_block_start").isin(places))
        for row in cut.mapInArrow(_heads, "file string, start long, head string").toLocalIterator():
            heads[row.file][row.start] = row.head
    starts = {file: _starts(surveys, heads[file]) for file, surveys in by_file.items()}
    forms = {s["file"]: s["form"] for surveys in by_file.values() for s in surveys if s["start"] == 0}
    cells = pieces.mapInArrow(_read_cells(starts, forms), "document string, row string, column string, value string")
    return (cells.groupBy("document", "row").pivot("column", list(columns)).agg(F.first("value"))
            .select(*columns, "document", "row"))
