"""Find personal data in texts, disguised or not, at its place in the original.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by
pattern. Disguised ones are found on a rewritten text: lookalike characters, spelled
digits and spelled or bracketed "at" and "dot" become what they stand for, while every
rewritten character remembers the span it came from, which leads a find back to the source.
All positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9. -]+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Letters of other alphabets that look like Latin ones.
LOOKALIKES = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p",
              "ѕ": "s", "х": "x", "у": "y", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K",
              "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i",
              # Stops, dashes, spaces and marks without width.
              "․": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-",
              " ": " ", " ": " ", "​": "", "‌": "", "‍": "", "⁠": "", "­": ""}
# Besides them, whatever Unicode itself holds to be a form of an ASCII character.
ODD_CHARACTER = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "⁰-₎①-⑳﹒-﹫"
                           "！-～٠-٩۰-۹०-९\U0001d400-\U0001d7ff]")
WORD = "|".join(DIGIT_WORDS)
# What may stand between two digits of a number, spelled or not.
BETWEEN = r"(?:[\s,()-]+(?:(?:dot|point|dash)[\s,-]+)?|\.)"
DIGITS = re.compile(rf"(?:\bplus\s+)?(?:\b(?:{WORD})\b|(?<![0-9])[0-9]+)(?:{BETWEEN}(?:(?:{WORD})\b|[0-9]+))*", re.I)
DIGIT_PART = re.compile(rf"plus|dot|point|dash|{WORD}|[0-9]+", re.I)
BRACKETED = re.compile(r"[\[({<]\s*(at|@|dot|\.)\s*[\])}>]", re.I)
SPOKEN = re.compile(r"(?<=[A-Za-z0-9])\s+at\s+[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)*"
                    r"(?:\s+dot\s+|\.)[A-Za-z]{2,}"
                    r"|(?<=@)[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)+", re.I)
SPOKEN_MARK = re.compile(r"\s+(at|dot)\s+", re.I)
# Names that are no ordinary words, so "at" behind them is not the one of "look at example.com".
MAIL_NAME = re.compile(r"[A-Za-z0-9%+-]*[A-Za-z][A-Za-z0-9%+-]*[._+][A-Za-z0-9._%+-]*|[A-Za-z]{2,}[0-9]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the undisguised finds; ``kind`` is the place in ``KINDS``.

    Matches of a kind are the leftmost ones that do not overlap. One that fails its check
    is left out, and the search goes on behind it.
    """
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        local = text[last:at]
        start = last + len(local.rstrip(LOCAL_CHARACTERS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for run in NUMBERS.finditer(text):
        for m in IP.finditer(text, *run.span()):
            if all(len(x) <= 3 and int(x or 0) <= 255 for x in (x.lstrip("0") for x in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, *run.span()):
            digits = NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


class Rewritten:
    """A text with parts replaced, where each character knows its source span."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, None, None

    def replace(self, parts: list[tuple[int, int, str]]) -> None:
        """Replace ``(start, end, new)`` parts, given in order and without overlap."""
        if not parts:
            return
        starts = self.starts or list(range(len(self.text)))
        ends = self.ends or list(range(1, len(self.text) + 1))
        text, new_starts, new_ends, last = [], [], [], 0
        for a, b, new in parts:
            text += [self.text[last:a], new]
            new_starts += starts[last:a] + [starts[a]] * len(new)
            new_ends += ends[last:a] + [ends[b - 1]] * len(new)
            last = b
        self.text = "".join([*text, self.text[last:]])
        self.starts, self.ends = new_starts + starts[last:], new_ends + ends[last:]


def _plain_character(c: str) -> str:
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    return str(unicodedata.digit(c)) if unicodedata.digit(c, None) is not None else unicodedata.normalize("NFKC", c)


def _spelled(text: str) -> list[tuple[int, int, str]]:
    """Numbers with spelled digits or marks, and what they stand for.

    A digit word alone is none. Numerals stay apart from what is beside them, spelled digits are joined.
    """
    marks, parts = {"plus": "+", "dot": ".", "point": ".", "dash": "-"}, []
    for m in DIGITS.finditer(text):
        whole = m[0]
        if not any(c.isalpha() for c in whole):
            continue
        new, last, digits, numeral = [], 0, 0, False
        for x in DIGIT_PART.finditer(whole):
            word = x[0].lower()
            if word in marks:
                new.append(marks[word])
            else:
                if digits and new[-1] not in (".", "-"):
                    gap, beside = whole[last:x.start()], numeral + word.isdigit()
                    new.append(gap if gap == "." or beside == 2 else " " * beside)
                new.append(DIGIT_WORDS.get(word, word))
                digits, numeral = digits + 1, word.isdigit()
            last = x.end()
        if digits > 1 or whole[:4].lower() == "plus":
            parts.append((m.start(), m.end(), "".join(new)))
    return parts


def _bracketed(text: str) -> list[tuple[int, int, str]]:
    """Bracketed "at" and "dot" with the white space around them, and what they stand for."""
    parts, last = [], 0
    for m in BRACKETED.finditer(text):
        start, end = last + len(text[last:m.start()].rstrip()), m.end()
        while end < len(text) and text[end].isspace():
            end += 1
        parts.append((start, end, "@" if m[1].lower() in ("at", "@") else "."))
        last = end
    return parts


def _spoken(text: str) -> list[tuple[int, int, str]]:
    """Spoken "at" and "dot" of e-mail addresses, and what they stand for."""
    parts, last = [], 0
    for m in SPOKEN.finditer(text):
        end, at = m.end(), m.start() - (text[m.start() - 1] == "@")
        while end < len(text) and text[end] in LOCAL_CHARACTERS:
            end += 1
        if at == m.start() and (text[end:end + 1] == "@" or SPOKEN.match(text, end)):
            continue  # as in "me at jane dot doe at example dot com": the name of the next one
        dots, start = [], at
        while True:
            while start > last and text[start - 1] in LOCAL_CHARACTERS:
                start -= 1
            dot = start
            while dot > last and text[dot - 1].isspace():
                dot -= 1
            before = dot - 3
            while before > last and text[before - 1].isspace():
                before -= 1
            if not (last < before < dot - 3 and dot < start and text[dot - 3:dot].lower() == "dot"
                    and text[before - 1] in LOCAL_CHARACTERS):
                break
            dots.append((before, start, "."))
            start = before
        marks = [(m.start() + x.start(), m.start() + x.end(), "@" if x[1].lower() == "at" else ".")
                 for x in SPOKEN_MARK.finditer(m[0])]
        if at < m.start() or dots or len(marks) > 1 or MAIL_NAME.fullmatch(text, start, at):
            parts += dots[::-1] + marks
            last = m.end()
    return parts


def _apart(finds: list, more: list) -> list:
    """Those of ``more`` that overlap none of ``finds`` of their kind."""
    starts, ends = ([[x[at] for x in finds if x[1] == kind] for kind in range(len(KINDS))] for at in (0, 2))
    added = []
    for a, kind, b in more:
        near = bisect_right(ends[kind], a)  # the first find that ends behind a
        if near == len(ends[kind]) or starts[kind][near] >= b:
            added.append((a, kind, b))
    return added


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Finds that only show once disguises are undone, as ``plain_spans`` gives them."""
    new, early = Rewritten(text), []

    def finds() -> list[tuple[int, int, int]]:
        return [(new.starts[a], kind, new.ends[b - 1]) for a, kind, b in plain_spans(new.text)]

    if not text.isascii() and ODD_CHARACTER.search(text):
        new.replace([(m.start(), m.end(), _plain_character(m[0])) for m in ODD_CHARACTER.finditer(text)])
        early = finds()  # a digit word behind a number would spoil it below
    new.replace(_spelled(new.text))
    new.replace(_bracketed(new.text))
    new.replace(_spoken(new.text))
    if new.starts is None:
        return []
    late = finds()
    return sorted(late + _apart(late, early))


def private_spans(text: str) -> tuple[list, list]:
    """The plain finds, and those that undoing disguises adds; the latter never overlap the
    plain finds of their kind."""
    plain = plain_spans(text)
    return plain, _apart(plain, disguised_spans(text))


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row, ``spans`` an array of ``(kind, start, end, disguised)``.

    Spans are in order of start, then of ``KINDS``. NULL and empty texts have no spans. Ids may
    be NULL or repeated; other columns are ignored.
    """
    def run(batches):
        import pyarrow as pa
        one = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                plain, added = private_spans(text or "")
                rows.append([{"kind": KINDS[kind], "start": a, "end": b, "disguised": more}
                             for a, kind, b, more in sorted([(*x, False) for x in plain] + [(*x, True) for x in added])])
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(one))], ["doc_id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")


def mask_private_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every find replaced by its kind in angle brackets; all else unchanged.

    Finds that overlap are replaced as one, named after the first.
    """
    place = docs.columns.index(text_column)

    def masked(text: str | None) -> str | None:
        plain, added = private_spans(text or "")
        parts, last = [], 0
        for a, kind, b in sorted(plain + added):
            if a >= last:
                parts += [text[last:a], f"<{KINDS[kind]}>"]
            last = max(last, b)
        return "".join([*parts, text[last:]]) if parts else text

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            texts = pa.array([masked(t) for t in batch.column(place).to_pylist()], pa.string())
            yield batch.set_column(place, text_column, texts)

    return docs.mapInArrow(run, docs.schema)
