"""Value rules against plain-Python statements of the same rules on generated inputs.

The inputs are made up for the tests: random weight texts and phone numbers in the
shapes the sources deliver, plus awkward variants.
"""

import random

import pytest

from storeledger.functions import normalize_phone, weight_to_kg


def python_weight(text):
    if text is None:
        return None
    t = text.rstrip(" .")
    unit = next((u for u in ("kg", "g", "ml", "oz") if t.endswith(u)), None)
    rest = t[: len(t) - len(unit)] if unit else t

    def number(x):
        x = x.strip(" ")
        try:
            if not x or any(c not in "0123456789.+-eE" for c in x):
                return None
            return float(x)
        except ValueError:
            return None
    if " x " in rest:
        parts = rest.split(" x ")
        a, b = number(parts[0]), number(parts[1])
        value = None if a is None or b is None else a * b
    else:
        value = number(rest)
    if value is None:
        return None
    if unit in ("g", "ml"):
        return value / 1000.0
    if unit == "oz":
        return value * 0.0283
    return value


def random_weight(rng):
    n = lambda: rng.choice([str(rng.randint(1, 999)), f"{rng.uniform(0.01, 99):.2f}", "0", ".5", "1."])
    body = rng.choice([n(), f"{n()} x {n()}", f"{n()} x {n()} x {n()}", f"{n()}x{n()}"])
    unit = rng.choice(["kg", "g", "ml", "oz", "", "KG", "lb"])
    tail = rng.choice(["", " ", " .", ".", "  . "])
    return rng.choice([body + unit + tail, body + unit, "NULL", "", "abc"]) if rng.random() < 0.1 else body + unit + tail


def test_weights_match_python_rules(spark):
    rng = random.Random(11)
    texts = [random_weight(rng) for _ in range(3000)] + [None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "w string").select(weight_to_kg("w")).collect()]
    for text, value in zip(texts, got):
        want = python_weight(text)
        assert (value is None and want is None) or value == pytest.approx(want, rel=1e-12, abs=0), text


def python_phone(number, code):
    if number is None:
        return None
    if code == "US":
        if number.startswith("(") and ")" in number:
            number = number.replace("(", "").replace(")", " ")
        number = number.replace(".", " ").replace("-", " ").replace("x", " ext ")
        if number.startswith("001"):
            number = number[3:].strip(" ")
        return number if number.startswith("+1") else "+1 " + number
    if code in ("GB", "DE"):
        cc = "44" if code == "GB" else "49"
        if number.startswith("+" + cc) and "(0)" in number:
            number = number.replace("(0)", "")
        if number.startswith("("):
            number = number.replace("(", "").replace(")", "")
        if number.startswith("0"):
            number = "+" + cc + number[1:]
            if code == "DE":
                number = number.replace(" ", "")
        if number.startswith(cc):
            number = "+" + number
        return number
    return number


def random_phone(rng):
    d = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    shapes = [f"({d(3)}){d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}",
              f"001-{d(3)}-{d(3)}-{d(4)}x{d(2)}", f"+1-{d(3)}-{d(3)}-{d(4)}", f"+44(0){d(2)} {d(4)} {d(4)}",
              f"(0{d(2)}) {d(4)} {d(4)}", f"44 {d(2)} {d(4)} {d(4)}", f"0{d(2)} {d(4)} {d(4)}",
              f"+49(0){d(3)} {d(7)}", f"(0{d(3)}) {d(7)}", f"49{d(2)} {d(7)}", f"0{d(3)} {d(7)}",
              f"+44 {d(10)}", f"(({d(3)}))", f"0044 {d(3)}", "", "x.-()"]
    return rng.choice(shapes)


def test_phones_match_python_rules(spark):
    rng = random.Random(5)
    rows = [(random_phone(rng), rng.choice(["US", "GB", "DE", "FR", None])) for _ in range(3000)] + [(None, "GB")]
    df = spark.createDataFrame(rows, "phone string, code string")
    got = [r[0] for r in df.select(normalize_phone("phone", "code")).collect()]
    for (phone, code), value in zip(rows, got):
        assert value == python_phone(phone, code), (phone, code)
