"""Strict time and day parsers against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from fleetlake.functions.parsing import parse_day, parse_event_time

TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
DAY_RE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")


def py_time(s: str | None):
    if s is None:
        return None
    m = TIME_RE.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se),
                        int((frac or ".0")[1:].ljust(6, "0")), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 18 or zm > 59:
            return None
        t -= sign * dt.timedelta(hours=zh, minutes=zm)
    return t.replace(tzinfo=None)


def py_day(s: str | None):
    if s is None:
        return None
    m = DAY_RE.fullmatch(s.strip())
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _times(n: int) -> list[str]:
    rnd = random.Random(17)
    out = []
    for _ in range(n):
        y, mo, d = rnd.choice([2026, 2027, 2024]), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, se = rnd.randint(0, 24), rnd.randint(0, 60), rnd.randint(0, 60)
        sep = rnd.choice(["T", " ", "t", "_"])
        frac = rnd.choice(["", ".1", ".123", ".123456", ".1234567", "."])
        zone = rnd.choice(["", "Z", "+00:00", "+05:30", "-08:00", "+0530", "z", "+14:00"])
        s = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}{frac}{zone}"
        out.append(rnd.choice([s, s, s, s[:-1], " " + s, s + " ", str(rnd.randint(0, 2_000_000_000))]))
    return out + ["", "x", "2026-01-02", "2026-01-02T03:04"]


def test_event_time_parser(spark):
    texts = _times(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_event_time(F.col("t")).alias("v")).collect()}
    for t in texts:
        assert got[t] == py_time(t), t


def test_day_parser(spark):
    rnd = random.Random(5)
    texts = [f"{rnd.choice(['', ' ', '  '])}{rnd.randint(1999, 2027)}-{rnd.randint(0, 13)}-{rnd.randint(0, 32)}"
             f"{rnd.choice(['', ' ', 'x'])}" for _ in range(2000)]
    texts += ["2026-02-30", "2026-02-28", "2024-02-29", "2026-1-5", "2026-01-05", "26-01-05", "2026/01/05", "",
              "\t2026-03-04\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_day(F.col("t")).alias("v")).collect()}
    for t in texts:
        assert got[t] == py_day(t), repr(t)
