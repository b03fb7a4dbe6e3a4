"""The text parsers against plain-Python statements of the same rules, on generated strings."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from postlytics.functions import parse_count, parse_timestamp

INT_MAX = 2_147_483_647


def count_rule(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+)(?:\.([0-9]+))?([kM]?)", text)
    if not m:
        return None
    whole, frac, suffix = m.group(1), m.group(2) or "", m.group(3)
    scale = {"": 0, "k": 3, "M": 6}[suffix]
    value = int(whole) * 10**scale + (int((frac + "0" * scale)[:scale]) if scale else 0)
    return value if value <= INT_MAX else None


def timestamp_rule(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(7) or "").ljust(6, "0"))
    try:
        base = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def random_counts(rng, n):
    pieces = ["0", "00", "7", "12", "999", "1000", "2147483", "2147483647", "2147483648", "99999999999"]
    out = []
    for _ in range(n):
        text = rng.choice(pieces) + str(rng.randint(0, 999))[: rng.randint(0, 3)]
        if rng.random() < 0.5:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 9)))
        text += rng.choice(["", "", "k", "M", "m", "K", " ", "B"])
        if rng.random() < 0.1:
            text = rng.choice([" ", "-", ",", "+"]) + text
        out.append(text)
    return out + [None, "", "User Info Error"]


def random_times(rng, n):
    out = []
    for _ in range(n):
        y = rng.choice([1970, 2016, 2019, 2020, 2024, 9999])
        mo, d = rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d}{rng.choice([' ', 'T', 't', '_'])}{h:02d}:{mi:02d}:{s:02d}"
        if rng.random() < 0.4:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))
        text += rng.choice(["", "", "Z", "+05:30", "-05:00", "+0530", "z", " "])
        out.append(text)
    return out + [None, "", "unknown", "31/12/2019 08:15", "N/A"]


def test_parse_count_matches_rule(spark):
    texts = random_counts(random.Random(1), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_count(F.col("t"))).collect()]
    assert got == [count_rule(t) for t in texts]


def test_parse_timestamp_matches_rule(spark):
    texts = random_times(random.Random(2), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    expected = [timestamp_rule(t) for t in texts]
    mismatches = [(t, g, e) for t, g, e in zip(texts, got, expected) if g != e]
    assert not mismatches, mismatches[:5]
