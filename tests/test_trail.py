"""How a crawl of a small graph found each community, and what its posts are about."""

from tests.small_tables import graph_submissions, names_frame, submission, submissions_frame
from threadline.operators.keywords import community_keywords
from threadline.plans.crawl import CrawlRun, snowball_crawl
from threadline.plans.trail import discovery_trail


def test_trail_leads_back_to_a_seed(spark, scratch):
    snowball_crawl(graph_submissions(spark), names_frame(spark, ["alpha", "nowhere"]), scratch)
    found = {r["community"]: tuple(r)[1:] for r in discovery_trail(CrawlRun(spark, scratch)).collect()}
    assert found == {
        "alpha": (1, 0, None, None, ["alpha"]),
        "nowhere": (1, 0, None, None, ["nowhere"]),
        "beta": (2, 1, "ann", "a1", ["alpha", "beta"]),
        "gamma": (2, 1, "ann", "a1", ["alpha", "gamma"]),
        "delta": (3, 1, "dee", "g2", ["alpha", "gamma", "delta"]),
    }


def test_the_first_finder_and_its_first_post_count(spark, scratch):
    rows = [
        ("p2", "b", "zoe", 9, 1), ("p3", "b", "amy", 8, 2), ("p1", "a", "amy", 7, 3), ("p0", "b", "amy", 6, 4), ("q1", "new", "amy", 1, 9), ("q2", "new", "zoe", 1, 9),
    ]
    submissions = submissions_frame(spark, [submission(c, i, a, s, d) for i, c, a, s, d in rows])
    snowball_crawl(submissions, names_frame(spark, ["b", "a"]), scratch)
    found = {r["community"]: tuple(r)[1:] for r in discovery_trail(CrawlRun(spark, scratch)).collect()}
    assert found["new"] == (2, 2, "amy", "p1", ["a", "new"])


def test_keywords_weigh_terms_by_community(spark):
    titles = {"cats": ["Purr the", "purr the purr", "the"], "dogs": ["bark the", "the bone"], "none": ["?!"]}
    posts = submissions_frame(spark, [submission(c, f"{c}{i}", title=t) for c, x in titles.items() for i, t in enumerate(x)])
    found = [(r["community"], r["position"], r["term"], round(r["weight"], 6)) for r in community_keywords(posts, 2).orderBy("community", "position").collect()]
    # purr: 2/3 * ln(2/3 / (2/6)); the: 1 * ln(1 / (5/6)); bark and bone: 1/2 * ln(1/2 / (1/6))
    assert found == [("cats", 1, "purr", 0.462098), ("cats", 2, "the", 0.182322), ("dogs", 1, "bark", 0.549306), ("dogs", 2, "bone", 0.549306)]
