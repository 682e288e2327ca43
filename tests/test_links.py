"""Link extraction from Markdown bodies, case by case."""

import pytest
from pyspark.sql import functions as F

from threadline.functions.links import inner_urls

CASES = [
    ("[a](https://x.org/1)", ["https://x.org/1"]),
    ("[a](http://x.org) [b](http://x.org)", ["http://x.org", "http://x.org"]),
    ("https://x.org", None),
    ("[a](/r/x) [b](ftp://x.org)", None),
    ("[a](/r/x) [b](https://x.org)", ["https://x.org"]),
    ("[a](HTTPS://x.org)", None),
    ("[a](https://x.org/A_(b))", ["https://x.org/A_(b"]),
    ('[a](https://x.org "title")', None),
    ("![](https://x.org/i.png)", ["https://x.org/i.png"]),
    ("[![i](https://x.org/i)](https://x.org/p)", ["https://x.org/i"]),
    ("[a\nb](https://x.org)", None),
    ("[a\rb](https://x.org)", ["https://x.org"]),
    ("[open\n[a](https://x.org)", ["https://x.org"]),
    ("[a](https://x.org/a\u00a0b)", None),
    ("[a](https://x.org/a\u2003b)", None),
    ("[a](https://x.org/été)", ["https://x.org/été"]),
    ("x\r\n[a](https://x.org/1)\r\n[b](https://x.org/2)", ["https://x.org/1", "https://x.org/2"]),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def extracted(spark):
    df = spark.createDataFrame(list(enumerate(b for b, _ in CASES)), "i int, body string")
    rows = df.select("i", inner_urls(F.col("body")).alias("urls")).collect()
    return {r["i"]: r["urls"] for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_link_case(extracted, i):
    assert extracted[i] == CASES[i][1]


def test_long_bracket_runs_finish_quickly(spark):
    """Bodies made of long runs of brackets do not backtrack for ever."""
    bodies = ["[" * 40000, "[](" * 5000 + "[a](https://x.org)", ("[" * 200 + "\n") * 200]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(inner_urls(F.col("body"))).collect()]
    assert got == [None, ["https://x.org"], None]
