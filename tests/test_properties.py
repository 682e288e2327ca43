"""Random small archives checked against plain-Python versions of the rules.

Generated names mix case variants, and authors include null and empty
names; posts have repeated snapshots with other scores, null scores and
null times.  Copies of a post share everything but the score, so the
highest-scored copy is always one well-defined row.
"""

import tempfile
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.small_tables import names_frame, submissions_frame
from threadline.operators import authors as A
from threadline.operators import posts as P
from threadline.plans import crawl as C

COMMUNITIES = ["a", "A", "b", "c", "d", " a"]
AUTHORS = ["ann", "bob", "Ann", "", None]
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def archives(draw):
    posts = draw(st.lists(
        st.tuples(
            st.sampled_from(COMMUNITIES),
            st.sampled_from(AUTHORS),
            st.one_of(st.none(), st.integers(1, 20)),
        ),
        min_size=1, max_size=25,
    ))
    rows = []
    for i, (community, author, day) in enumerate(posts):
        scores = draw(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=3))
        created = datetime(2024, 1, day) if day else None
        for score in scores:
            rows.append((community, f"t{i}", author, f"p{i % 7}", score, "u", "", created))
    return rows


def best_copies(rows):
    """One row per (community, id): the highest score, a null lowest."""
    best = {}
    for r in rows:
        key = (r[0], r[3])
        if key not in best or (r[4] is not None and (best[key][4] is None or r[4] > best[key][4])):
            best[key] = r
    return list(best.values())


def top_rows(base, community, n):
    rows = [r for r in base if r[0] == community]
    rows.sort(key=lambda r: r[3])
    rows.sort(key=lambda r: (r[4] is None, -(r[4] or 0)))
    return rows[:n]


def history(base, author, n):
    rows = [r for r in base if r[2] == author]
    rows.sort(key=lambda r: r[0])
    rows.sort(key=lambda r: r[3], reverse=True)
    rows.sort(key=lambda r: (r[7] is None, -(r[7].timestamp() if r[7] else 0)))
    return [r[0] for r in rows[:n]]


def snowball(rows, seeds, n=3):
    base = best_copies(rows)
    visited, cache, frontier, out, round_no = set(), {}, set(seeds), set(), 1
    while frontier - visited:
        pending = frontier - visited
        posts = [r for c in pending for r in top_rows(base, c, n)]
        fresh = {a: history(base, a, n) for a in {r[2] for r in posts if r[2]} if a not in cache}
        cache.update(fresh)
        for r in posts:
            out.add((round_no, r[0], r[3], tuple(cache.get(r[2], []) if r[2] else [])))
        visited |= pending
        frontier = {c for h in fresh.values() for c in h} - visited
        round_no += 1
    return out


@SETTINGS
@given(archives())
def test_top_posts_match_the_rules_whatever_the_partitioning(spark, rows):
    base = best_copies(rows)
    expected = sorted((r[0], r[3], r[4]) for c in {r[0] for r in base} for r in top_rows(base, c, 2))
    df = submissions_frame(spark, rows)
    for parts in (1, 5):
        got = P.top_posts(df.repartition(parts), 2).select("community", "id", "score").collect()
        assert sorted(tuple(r) for r in got) == expected


@SETTINGS
@given(archives())
def test_histories_match_the_rules(spark, rows):
    base = best_copies(rows)
    df = submissions_frame(spark, rows)
    got = {r["author"]: r["communities"] for r in A.author_histories(A.recent_submissions(df, None, 2)).collect()}
    assert got == {a: history(base, a, 2) for a in {r[2] for r in base if r[2]}}


@SETTINGS
@given(archives(), st.sets(st.sampled_from(COMMUNITIES + ["nowhere"]), min_size=1, max_size=3))
def test_snowball_matches_a_plain_breadth_first_crawl(spark, rows, seeds):
    df = submissions_frame(spark, rows)
    posts = C.snowball_crawl(df, names_frame(spark, sorted(seeds)), tempfile.mkdtemp(prefix="snowball-"))
    got = {(r["round"], r["community"], r["id"], tuple(r["author_recent_communities"])) for r in posts.collect()}
    assert got == snowball(rows, seeds)
    assert len(got) == len({(c, i) for _, c, i, _ in got})
