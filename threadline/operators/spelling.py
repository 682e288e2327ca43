"""Suggest indexed words for searched words that the index lacks.

Two words at a distance of at most two edits share a key: a short word's keys are the word
with up to two characters left out; a longer one is cut into three parts, one of which both
words have unchanged, moved by two places at most.  Words meet by equal keys, and only
those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.text import tokens
from threadline.runtime import broadcast_if_small, settle

#: Most edits between a word and a suggestion.
EDITS = 2
#: Longest indexed word that is found by leaving out characters (at most 37 keys).
SHORT = 8
#: Largest number of keys of searched words sent to every task, so that the index's terms stay where they are.
BROADCAST_KEYS = 1_000_000

_KEY = "array<struct<size:int,part:int,text:string>>"


def _without_one(word: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(word))
    return F.when(word == "", F.array(word)).otherwise(
        F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    )


def _shortened(word: Column) -> Column:
    """Keys of a short word: itself, and with one and two characters left out."""
    one = _without_one(word)
    texts = F.array_distinct(F.concat(F.array(word), one, F.flatten(F.transform(one, _without_one))))
    return F.transform(texts, lambda x: F.struct(F.lit(0).alias("size"), F.lit(0).alias("part"), x.alias("text"))).cast(_KEY)


def _border(size: Column, part: int) -> Column:
    """Characters before a part of a word of ``size`` characters."""
    return F.floor(size * part / (EDITS + 1)).cast("int")


def _parts(word: Column, size: Column, shifts: range) -> Column:
    """The stretches of ``word`` where the parts of a word of ``size`` characters may lie."""
    found = []
    for part in range(EDITS + 1):
        start, end = _border(size, part), _border(size, part + 1)
        for shift in shifts:
            text = F.substr(word, start + shift + 1, end - start)
            fits = (start + shift >= 0) & (end + shift <= F.length(word))
            found.append(F.when(fits, F.struct(size.alias("size"), F.lit(part).alias("part"), text.alias("text"))))
    return F.filter(F.array(*found), lambda x: x.isNotNull()).cast(_KEY)


def term_keys(term: Column) -> Column:
    """Keys of an indexed word."""
    return F.when(F.length(term) <= SHORT, _shortened(term)).otherwise(_parts(term, F.length(term), range(1)))


def word_keys(word: Column) -> Column:
    """Keys of a searched word: one of them is a key of every indexed word within :data:`EDITS` edits."""
    length = F.length(word)
    sizes = F.filter(F.sequence(length - EDITS, length + EDITS), lambda n: n > SHORT)
    long = F.flatten(F.transform(sizes, lambda n: _parts(word, n, range(-EDITS, EDITS + 1))))
    return F.array_distinct(F.concat(F.when(length <= SHORT + EDITS, _shortened(word)).otherwise(F.array().cast(_KEY)), long))


def suggest_spellings(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """``word, suggestion, distance, requests`` for every searched word that ``terms`` (term, df) lacks.

    The nearest term is suggested, of equally near ones the one in most documents, then the
    first by name; null if none is near enough.
    """
    terms = settle(terms)  # read twice below
    asked = requests.select(F.explode(F.array_distinct(tokens(F.col("query_text")))).alias("word"))
    counts = asked.groupBy("word").agg(F.count(F.lit(1)).alias("requests"))
    missing = settle(counts.join(terms.select(F.col("term").alias("word")), "word", "left_anti"))
    wanted = settle(missing.select("word", F.explode(word_keys(F.col("word"))).alias("key")))
    held = terms.select("term", "df", F.explode(term_keys(F.col("term"))).alias("key"))
    pairs = held.join(broadcast_if_small(wanted, BROADCAST_KEYS), "key")
    near = pairs.withColumn("distance", F.levenshtein("word", "term", EDITS)).where("distance >= 0")
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "term")).alias("best"))
    return missing.join(best, "word", "left").select(
        "word", F.col("best.term").alias("suggestion"), F.col("best.distance").cast("int").alias("distance"), "requests"
    )
