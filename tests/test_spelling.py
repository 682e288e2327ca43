"""Suggested spellings against a comparison of all words with all terms.  The words are made up."""

import random

from pyspark.sql import functions as F

from threadline.operators.spelling import suggest_spellings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def requests(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "query_text string")


def index_terms(spark, terms):
    return spark.createDataFrame(list(terms.items()), "term string, df bigint")


def test_suggestions_match_a_full_comparison(spark):
    pick = random.Random(1)
    letters = "abé日𝒳"
    terms = {"".join(pick.choice(letters) for _ in range(pick.randint(1, 14))): pick.randint(1, 3) for _ in range(300)}
    words = {"x" * 3000, "a" * 13, "zz", "b"}
    for term in sorted(terms) * 2:
        word = list(term)
        for _ in range(pick.randint(1, 3)):
            at = pick.randrange(len(word) + 1)
            word[at : at + pick.randint(0, 1)] = pick.choice(["", "", *letters])
        words.add("".join(word))
    expected = {}
    for word in words - terms.keys() - {""}:
        near = [(edits(word, t), -n, t.encode()) for t, n in terms.items() if abs(len(t) - len(word)) <= 2]
        distance, _, term = min((x for x in near if x[0] <= 2), default=(None, None, None))
        expected[word] = (term and term.decode(), distance, 1)
    found = suggest_spellings(requests(spark, words), index_terms(spark, terms)).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected


def test_requests_count_once_per_word(spark):
    asked = requests(spark, ["Sparc sparc!", '"SPARC" lake', "lake", None, "", "?!", "qqqqqq"])
    found = suggest_spellings(asked, index_terms(spark, {"spark": 2, "spare": 9, "lake": 1})).collect()
    assert sorted(map(tuple, found)) == [("qqqqqq", None, None, 1), ("sparc", "spare", 1, 2)]


def test_indexed_terms_are_computed_once(spark):
    requests = spark.createDataFrame([("sparc",)], "query_text string")
    terms = spark.createDataFrame([("spark",)], "word string").groupBy(F.upper("word").alias("upper")).agg(F.count("*").alias("df"))
    found = suggest_spellings(requests, terms.select(F.lower("upper").alias("term"), "df"))
    assert [r["suggestion"] for r in found.collect()] == ["spark"]
    assert "upper(" not in found._jdf.queryExecution().executedPlan().toString()
