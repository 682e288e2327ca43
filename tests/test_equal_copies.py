"""Top posts and author histories pick the same one of equally scored copies."""

from tests.small_tables import submission, submissions_frame
from threadline.operators.authors import author_histories, recent_submissions
from threadline.operators.posts import top_posts
from threadline.schemas import SUBMISSIONS


def test_author_of_the_kept_copy_has_a_history(spark):
    rows = [("birds", "zzz", "ann", "p1", 5, "u", "", None), ("birds", "aaa", "bob", "p1", 5, "u", "", None)]
    archive = spark.createDataFrame(rows, SUBMISSIONS)
    author = top_posts(archive).first()["author"]
    histories = {r["author"]: r["communities"] for r in author_histories(recent_submissions(archive)).collect()}
    assert histories[author] == ["birds"]


def test_history_leaves_out_a_post_whose_best_copy_names_somebody_else(spark):
    """The author filter must see all copies of a post, not only those by the wanted author."""
    archive = submissions_frame(spark, [submission("alpha", "p1", "ann", 1, 1), submission("alpha", "p1", "bob", 9, 1), submission("beta", "p2", "ann", 1, 2)])
    wanted = spark.createDataFrame([("ann",)], "author string")
    assert [r["id"] for r in recent_submissions(archive, wanted).collect()] == ["p2"]
