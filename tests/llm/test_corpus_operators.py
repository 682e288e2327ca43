"""Each corpus operator against a plain computation, on small tables with odd rows.

All texts are made up for these tests.
"""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from threadline.llm import class_model, decontamination, jobs, language, lattice, near_duplicates, token_counts, token_files, top_products, toxicity, url_reputation
from threadline.llm.words import hash_words, text_parts
from threadline.runtime import new_run_dir

LONG = "x" * 20_000
ODD = [(1, None), (2, ""), (3, "   "), (4, "!!! 123"), (5, LONG), (6, "Ünï 日本 “x” <|endoftext|> it's 'S"), (7, "a  b\n\nc\t d"), (8, "one"), (8, "one")]


def table(spark, rows, kinds="doc_id bigint, text string"):
    """Rows with extra columns whose names operators use inside."""
    df = spark.createDataFrame(rows, kinds)
    for name in ("score", "word", "n", "ids", "block"):
        df = df if name in df.columns else df.selectExpr("*", f"'x' as {name}")
    return df


def prose(seed, n=120):
    pick = random.Random(seed)
    return " ".join(pick.choice("amber birch cedar delta ember flint grove haven inlet jetty knoll larch".split()) + str(pick.randrange(40)) for _ in range(n))


def test_text_parts_hold_all_rows_in_order():
    texts = ["ab", None, "", "a long text", "é", "abc", "", "x"]
    batch = pa.record_batch({"doc_id": list(range(8)), "text": pa.array(texts, pa.string())})
    for given in ([batch], [batch.slice(2, 5)], [batch.slice(0, 0)], []):
        for most in (1, 4, 100):
            parts = list(text_parts(given, most))
            assert [r for p in parts for r in p.to_pylist()] == [r for b in given for r in b.to_pylist()]
            assert all(len(p) == 1 or sum(len((x or "").encode()) for x in p["text"].to_pylist()) <= most for p in parts)


def test_words_match_a_regular_expression():
    texts = [x for _, x in ODD] + ["Hello WORLD a-b", "ab日本cé です", "日", "ไทย", "é𠀀z", "日本"]
    words = hash_words(pa.array(texts))
    lone = "\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3000-\u9fff\U00020000-\U0003ffff"
    expected = [re.findall(rf"[{lone}]|(?:(?![{lone}])[0-9a-z\x80-\U0010ffff])+", re.sub("[A-Z]", lambda m: m[0].lower(), x or "")) for x in texts]
    assert np.diff(words.bounds).tolist() == [len(x) for x in expected]
    assert len(set(words.hashes.tolist())) == len({w for x in expected for w in x})


def test_token_files_hold_the_library_ids(spark):
    definition = jobs._tokenizer("word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    rows = ODD + [(i, prose(i)) for i in range(20, 60)]
    index = token_files.write_token_files(table(spark, rows), new_run_dir(spark, "test"), definition, 2, length=64)
    found = sorted(token_files.documents_in_files(index).collect())
    at = 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda x: (x[0], x[1] or "")), found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row)[:4] == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    ids, mask = token_files.TokenFile(index.orderBy("part").first()["file"])[0]
    assert len(ids) == len(mask) == 64


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 20)
    encoder, asked = token_files.WordEncoder(jobs._tokenizer("word_bpe_49k.json").read_text()), Counter()
    find = encoder.words.find
    monkeypatch.setattr(encoder.words, "find", lambda word: asked.update([word]) or find(word))
    for i in range(50):
        text = f"amber birch {'abcdefghij'[i // 10]}x{'abcdefghij'[i % 10]}"
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert asked["amber"] == asked["birch"] == 1 and len(encoder.words) <= 20


def test_token_files_of_no_documents(spark):
    index = token_files.write_token_files(table(spark, []), new_run_dir(spark, "test"), jobs._tokenizer("word_bpe_49k.json").read_text(), 2)
    assert token_files.documents_in_files(index).collect() == []


def test_urls_follow_the_longest_rule_then_reputation(spark):
    urls = ["http://A.Example.net/en/x?q", "https://b.example.net/fr/", "http://shop.org/fr/#a", "http://bad.io/x", "http://good.io/x", None, "no scheme", "http://net"]
    pages = table(spark, list(enumerate(urls)) + [(100 + i, "http://bad.io/") for i in range(60)] + [(200 + i, "http://good.io/") for i in range(60)], "page_id bigint, url string")
    outcomes = table(spark, [(100 + i, 0) for i in range(60)] + [(200 + i, 1) for i in range(60)] + [(None, 1), (0, None)], "page_id bigint, good int")
    found = {r["page_id"]: tuple(r)[1:5] for r in url_reputation.judge_urls(pages, outcomes, jobs.URL_RULES).collect()}
    assert len(found) == len(urls) + 120
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[1] == ("b.example.net", "/fr/", "net/", "block")
    assert found[2] == ("shop.org", "/fr/", "org/fr/", "allow")
    assert found[3][2:] == (None, "block") and found[4][2:] == (None, "allow")
    assert found[5][:3] == found[6][:3] == ("", "", None)
    assert found[7][:3] == ("net", "", None)
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0), jobs.URL_RULES).collect() == []


def test_token_counts_and_lattice_agree_with_the_library(spark, monkeypatch):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    import sentencepiece

    pieces = jobs.pieces()
    model.ParseFromString(jobs._tokenizer("piece_bpe_32k.model").read_bytes())
    model.trainer_spec.model_type = 1  # the library's own best path over the same scores
    for piece in model.pieces:
        piece.score = pieces.scores.get(piece.piece, piece.score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    rows = ODD + [(i, prose(i, 30)) for i in range(20, 30)] + [(31, "ab" * 500), (32, "日本語の文章には空白がない。" * 50)]
    expected = Counter((i, len(library.encode(x or ""))) for i, x in rows)
    docs = table(spark, rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, pieces).collect())) == expected
    for common in (lattice.COMMON_BYTES, 2000, 0):  # with all, some or none of the words sent to every task
        monkeypatch.setattr(lattice, "COMMON_BYTES", common)
        decoded = lattice.encode(docs, pieces, with_text=True).collect()
        assert Counter((r["doc_id"], len(r["ids"])) for r in decoded) == expected
        assert Counter((r["doc_id"], r["text"]) for r in decoded) == Counter((i, x or "") for i, x in rows)
    again = lattice.decode(lattice.encode(docs, pieces), pieces).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in again) == Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in decoded)
    assert lattice.encode(table(spark, []), pieces).collect() == []


def test_toxicity_learns_words_and_leaves_others_alone(spark):
    rows = [(i, prose(i, 40) + (" zounds" if i % 4 == 0 else "")) for i in range(400)]
    docs = table(spark, rows + [(1000 + i, x) for i, x in ODD])
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (7, None), (5000, 1)], "doc_id bigint, label int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= scores[1000 + i] < 0.5 for i, _ in ODD)
    kept = toxicity.keep_harmless(docs, model)
    assert kept.columns == docs.columns and kept.count() == 300 + len(ODD)
    assert {r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels.limit(0))).collect()} == {0.0}


def test_class_model_base_scores_are_add_one_counts(spark):
    rows = [(i, prose(i % 30, 50)) for i in range(60)] + ODD
    docs = table(spark, rows).select("doc_id", "text", "block")
    model, others = class_model.train(docs.filter("doc_id % 2 = 0").select("text"))
    tokens = lambda x: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or "")) + [None]
    counts = Counter(t for i, x in rows if i % 2 == 0 for t in tokens(x))
    total = sum(counts.values())
    expected = sorted((i, len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), total, round(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(x)), 6)) for i, x in rows)
    found = class_model.score(docs, model, others).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(r["score"] < 0 and r["block"] == "x" for r in found)
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    model, others = class_model.train(docs.limit(0).select("text"))
    assert len(class_model.score(docs, model, others).collect()) == len(rows)


def test_unseen_words_score_below_seen_ones(spark, monkeypatch):
    monkeypatch.setattr(class_model, "VOCABULARY", 100)
    train = [(i, prose(i, 50) + f" once{i}") for i in range(60)]
    model, others = class_model.train(table(spark, train).select("text"))
    pick = random.Random(9)
    letters = " ".join("".join(pick.choices("abcdefghij", k=7)) for _ in range(50))
    docs = table(spark, [(1, prose(99, 50)), (2, letters), (3, "once3"), (4, "never")]).select("doc_id", "text")
    found = {r["doc_id"]: r["score"] for r in class_model.score(docs, model, others).collect()}
    assert found[2] < found[1] and found[4] < found[3]


def test_rarer_words_join_the_class_of_words_in_the_same_places(spark, monkeypatch):
    monkeypatch.setattr(class_model, "VOCABULARY", 8)
    pick = random.Random(2)
    nouns, verbs = (["n0", "n1", "n2", "n3"], ["v0", "v1", "v2", "v3"])
    rare = {f"rare{kind}{i}": kind for kind in "nv" for i in range(20)}
    texts = [" ".join(f"{pick.choice(nouns)} {pick.choice(verbs)}" for _ in range(30)) for _ in range(200)]
    texts += [f"n0 {w} n1 v2" if kind == "v" else f"v0 {w} v1 n2" for w, kind in rare.items() for _ in range(6)] + ["seldom"]
    model, others = class_model.train(spark.createDataFrame([(x,) for x in texts], "text string"), classes=2)
    classes = lambda words: model.classes[np.searchsorted(model.words, hash_words(pa.array([" ".join(words)])).hashes.view(np.int64))].tolist()
    noun, verb = classes(["n0", "v0"])
    assert noun != verb and classes(nouns + verbs) == [noun] * 4 + [verb] * 4
    assert classes(rare) == [noun if kind == "n" else verb for kind in rare.values()]
    assert classes(["seldom"]) == [2]
    # the words of each class and their probabilities
    for kind in (noun, verb):
        assert sum(10 ** model.emission[model.classes == kind]) == pytest.approx(1)
    assert (10**model.transition).sum(1) == pytest.approx(1)


def test_exchange_separates_words_that_alternate():
    bigrams = np.zeros((6, 6))
    bigrams[0:2, 2:4] = bigrams[2:4, 0:2] = 50
    bigrams[5, 5] = 1
    member = class_model.exchange(bigrams, classes=2)
    assert member[0] == member[1] != member[2] == member[3]


def test_leaks_are_found_with_a_fifth_of_the_words_edited(spark):
    items = [(i, prose(1000 + i, 20 + i)) for i in range(30)]
    pick = random.Random(3)
    rows = []
    for i, text in items:
        words = text.split()
        for at in pick.sample(range(len(words)), len(words) // 6):
            words[at] = pick.choice(["", "other", words[at] + " more"])
        rows.append((i, f"{prose(i, 80)} {' '.join(words).upper()} {prose(i + 50, 80)}"))
    clean = [(100 + i, prose(5000 + i, 200)) for i in range(30)] + [(200 + i, x) for i, x in ODD]
    benchmark = table(spark, [*items, (90, None), (91, ""), (92, "one"), items[0]], "item_id bigint, text string")
    found = decontamination.find_leaks(table(spark, rows + clean), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(30)}
    assert decontamination.find_leaks(table(spark, rows), benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("n", [20, 39, 79, 150, 300])
def test_leaks_are_found_wherever_the_edits_are(n):
    pick = random.Random(n)
    words = lambda k: [f"w{pick.randrange(3000)}" for _ in range(k)]
    shorter = max(5 * 2**i for i in range(7) if 5 * 2**i <= n)
    items = [words(n) for _ in range(40)]
    searcher = decontamination.Searcher([" ".join(x) for x in items + [words(shorter) for _ in range(5)]])
    edits = n // 5
    for places in (range(edits), range(0, 2 * edits, 2), range(n // 2, n // 2 + edits), range(n - 2 * edits, n, 2), pick.sample(range(n), edits)):
        docs = [" ".join([*words(60), *(f"edit{pick.randrange(10**9)}" if i in places else x for i, x in enumerate(item)), *words(60)]) for item in items]
        found = {(row, item) for row, item, _, _ in searcher.find(pa.array(docs))}
        assert found <= {(i, i) for i in range(40)} and len(found) >= 36


def han(seed, n):
    """Characters in no meaningful order."""
    pick = random.Random(seed)
    return "".join(chr(pick.randrange(0x4E00, 0x5200)) for _ in range(n))


def test_texts_without_blanks_are_compared_by_character(spark):
    item = han(1, 60)
    edited = item[:20] + "一" + item[21:]
    docs = table(spark, [(1, han(2, 200) + item + han(3, 200)), (2, han(4, 400)), (3, han(5, 100) + edited), (4, han(4, 399) + "一")])
    leaks = decontamination.find_leaks(docs, table(spark, [(7, item)], "item_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks) == [(1, 7), (3, 7)]
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 2}


def test_best_match_is_the_least_edit_distance():
    pick = random.Random(4)
    for _ in range(200):
        item, text = ([pick.randrange(4) for _ in range(n)] for n in (pick.randint(1, 8), pick.randint(0, 15)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        assert decontamination.best_match(item, text)[0] == min(row)


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK", 64)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (400, 12))
    vectors[300:] = vectors[7]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 12), (950, [float("nan")] * 12)]
    whole = top_products.quantized(table(spark, rows, "vec_id bigint, embedding array<float>"), 256)
    found = top_products.top_products(whole.filter("vec_id % 50 = 0"), whole, 5).collect()
    values = np.floor(256 * vectors.astype(np.float32).astype(float))
    expected = []
    for q in range(0, 400, 50):
        order = sorted((-int(values[q] @ values[i]), i) for i in range(400) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected
    assert len(top_products.top_products(whole.limit(3), whole.limit(3), 5).collect()) == 6
    assert top_products.top_products(whole.limit(0), whole, 5).collect() == []


def test_languages_are_told_apart_by_phrases(spark):
    syllables = {"aa": "ka ro ti mun sel", "bb": "vø zy qua pli orn"}

    def text(lang, seed, n=40):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables[lang].split(), k=pick.randint(1, 4))) for _ in range(n))

    rows = [(i, text(lang, i), lang) for i in range(100) for lang in [("aa", "bb")[i % 2]]]
    odd = [(1000 + i, x, None) for i, x in ODD]
    docs = table(spark, rows + odd, "doc_id bigint, text string, lang string")
    samples = language.learn(docs.filter("doc_id < 60"))
    found = {r["doc_id"]: r for r in language.identify(docs, samples).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[60:])
    assert [found[1000 + i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und"] * 4 and found[1001]["score"] == 0
    assert found[1005]["lang_pred"] in samples
    kept = language.keep_known(docs, samples)
    assert kept.columns == docs.columns and kept.filter("doc_id < 100").count() == 100
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_a_language_with_one_short_word_takes_no_other_texts():
    texts = {"aa": [prose(i) for i in range(40)], "bb": [prose(i)[::-1] for i in range(40)], "cc": ["il"]}
    identifier = language.Identifier({lang: language._normal(x) for lang, x in texts.items()})
    found, _, _ = identifier(pa.array([prose(100), prose(101)[::-1], "il", "quick brown foxes jump"]))
    assert found[:3].tolist() == ["aa", "bb", "cc"] and found[3] != "cc"


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(6)
    rows = []
    for family in range(12):
        words = prose(family, 150).split()
        for copy in range(6):
            edited = list(words)
            for at in pick.sample(range(150), copy // 2):
                edited[at] = "edit"
            rows.append((family * 10 + copy, " ".join(edited)))
    rows += [(500 + i, x) for i, x in ODD if i != 8] + [(600, "one"), (601, "One!"), (602, "two"), (0, rows[0][1])]

    def sets(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    shingles = {i: sets(x) for i, x in rows}
    group = {i: i for i, _ in rows}
    for a in sorted(group):
        for b in sorted(group):
            if a < b and shingles[a] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert len(found) == len(rows) and {r["doc_id"]: r["group_id"] for r in found} == group
    assert near_duplicates.near_duplicate_groups(table(spark, [])).collect() == []


def test_copies_of_an_absent_original_are_one_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 300)
    pick = random.Random(8)
    words = prose(1, 220).split()
    rows = []
    for copy in range(1500):
        edited = list(words)
        for at in pick.sample(range(220), 3):
            edited[at] = f"edit{pick.randrange(10**6)}"
        rows.append((copy, " ".join(edited)))
    head = prose(2, 100)  # the same beginning does not make these copies
    rows += [(10_000 + i, f"{head} {prose(3000 + i, 50)}") for i in range(400)]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()}
    assert {found[i] for i in range(1500)} == {0}
    assert all(found[i] == i for i, _ in rows[1500:])


def test_members_of_different_blocks_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rows = [(i, prose(i // 2, 100) + " edit" * (i % 2)) for i in range(24)]
    members = spark.createDataFrame([(1, 24, i) for i, _ in rows], "bucket bigint, n bigint, doc_id bigint")
    roots = spark.createDataFrame([], "node bigint, root bigint")
    found = near_duplicates._compare_rest(members, spark.createDataFrame(rows, "doc_id bigint, text string"), roots)
    assert sorted(map(tuple, found.collect())) == [(i, i - i % 2) for i in range(24)]


def test_all_similar_texts_of_a_block_are_joined():
    base = prose(1, 100).split()
    texts = [" ".join([*base[:i], *(["other"] * 2), *base[i + 2 :]]) for i in (0, 50, 98)] + [prose(2, 100), None]
    links = lambda roots, sides: near_duplicates.similar_roots(pa.array(texts), np.array(roots), np.array(sides))
    assert links([0, 1, 2, 3, 4], [0, 1, 2, 3, 4]) == [(0, 1), (0, 2)]
    assert links([0, 0, 2, 3, 4], [0, 0, 0, 1, 1]) == []


def test_pipeline_drops_what_each_stage_rejects(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    result = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert 0 < len(result) < len(texts) and all(texts[i] == x for i, x in result.items())
    assert len(set(result.values())) == len(result)
