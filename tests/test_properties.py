"""Column expressions against brute-force Python versions on many
generated inputs (fixed seed), each checked in one Spark job."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from burstlens.functions import map_header, normalize_header, parse_burst_date, pipe_size_label
from burstlens.functions.headers import HEADER_RULES
from burstlens.operators.clean import HeaderCollision, conform_headers

LAYOUTS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M", "%Y-%m-%d", "%m/%d/%Y")
STRICT = {
    "%Y-%m-%d %H:%M:%S": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    "%Y-%m-%d %H:%M": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}",
    "%Y-%m-%dT%H:%M": r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}",
    "%Y-%m-%d": r"\d{4}-\d{2}-\d{2}",
    "%m/%d/%Y": r"\d{2}/\d{2}/\d{4}",
}


def brute_force_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    for layout in LAYOUTS:
        if re.fullmatch(STRICT[layout], t, flags=re.ASCII):
            try:
                return datetime.strptime(t, layout)
            except ValueError:
                return None
    return None


def random_date_texts(rng: random.Random, n: int) -> list[str | None]:
    out: list[str | None] = [None, "", " ", "45296", "not a date", "2024-02-29", "2023-02-29", "12/31/2023", "31/12/2023"]
    for _ in range(n):
        y, mo, d = rng.randint(1, 9999), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        layout = rng.choice(["{y:04d}-{mo:02d}-{d:02d}", "{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
                             "{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}", "{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}",
                             "{mo:02d}/{d:02d}/{y:04d}", "{y}-{mo}-{d}", "{mo}/{d}/{y}", "{y:04d}/{mo:02d}/{d:02d}"])
        text = layout.format(y=y, mo=mo, d=d, h=h, mi=mi, s=s)
        out.append(rng.choice(["", " ", "  "]) + text + rng.choice(["", " ", "x"]))
    return out


def test_date_parsing_matches_brute_force(spark):
    texts = random_date_texts(random.Random(7), 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", parse_burst_date(F.col("t")).alias("p")).collect())
    mismatches = [(texts[i], got[i], brute_force_date(texts[i])) for i in got if got[i] != brute_force_date(texts[i])]
    assert not mismatches, mismatches[:10]


def brute_force_size(text):
    if text is None or text == "" or text.lower() == "nan":
        return "Unknown"
    if re.fullmatch(r"[0-9]+\.0", text):
        return text[:-2]
    return text


def test_size_labels_match_brute_force(spark):
    rng = random.Random(11)
    pieces = ["100", "100.0", "12.5", "0.0", "nan", "NaN", "NAN", "", " ", "mm", ".0", "7", "007.0", "1.00", "x"]
    texts = [None] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 3))) for _ in range(2000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", pipe_size_label("t").alias("p")).collect())
    assert all(got[i] == brute_force_size(texts[i]) for i in got)


def brute_force_header(header):
    """One character at a time: keep letters, digits and underscores, and one underscore for what lies between."""
    out, gap = "", False
    for ch in header.strip().lower():
        if ch == "_" or ch.isalnum():
            out, gap = out + ch, False
        elif not gap:
            out, gap = out + "_", True
    return out


def brute_force_field(name):
    return next((field for needles, field in HEADER_RULES if any(n in name for n in needles)), name)


def test_header_rules_match_brute_force(spark):
    rng = random.Random(3)
    alphabet = list("abcXYZ _-()/.é") + ["Ré", "ß", "Ω", "名", "٣", "²", " ", "\t", "Officer", "Date", "Size", "Area"]
    headers = ["Pipe Size (mm)", "  Région ", "Date/Time", "Updated By", "Unnamed: 3", "2024"] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))) for _ in range(1500)
    ]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, h string")
    got = {r.i: (r.n, r.m) for r in df.select("i", normalize_header("h").alias("n"), map_header(normalize_header("h")).alias("m")).collect()}
    for i, h in enumerate(headers):
        assert got[i] == (brute_force_header(h), brute_force_field(brute_force_header(h))), h
    for h in headers[:20]:
        assert conform_headers(df.select(df.i.alias(h))).columns == [brute_force_field(brute_force_header(h))]
    with pytest.raises(HeaderCollision, match="Burst Time.*Date"):
        conform_headers(df.select(df.i.alias("Burst Time"), df.h.alias("Date")))
    renamed = conform_headers(df.select(df.i.alias("Burst Time"), df.h.alias("Date")), {"burst_time": "at"})
    assert renamed.columns == ["at", "burst_date"]
