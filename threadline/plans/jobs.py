"""Batch jobs over a folder of input tables.

Each ``run_*`` function takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.  Parameters that a job
needs (which frontier file, which round, which query) are chosen from the
tables: the newest valid frontier file is the current frontier, the latest
round of the author log is the current round, the distinct names of the
seed feed are the crawl's seeds, and the most asked request is the query
of the single-query rankings.  Jobs that keep state write it under a fresh
folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.ranking import DEFAULT_MODE
from threadline.operators import authors as A
from threadline.operators import keywords as K
from threadline.operators import frontier as FR
from threadline.operators import posts as P
from threadline.operators import quality as Q
from threadline.operators import search as S
from threadline.operators import crawl_plan, importance, phrase_search, spelling
from threadline.operators.corpus import merge_rounds, read_corpus, round_from_shard
from threadline.operators.seeds import covering_seeds
from threadline.plans import crawl as C
from threadline.plans import params
from threadline.plans.index_store import IndexStore
from threadline.plans.trail import discovery_trail
from threadline.runtime import materialize, new_run_dir
from threadline.schemas import AUTHOR_CACHE, COMMUNITIES, POSTS_COLUMNS
from threadline.sources import author_log as AL
from threadline.sources import frontier_files as FF
from threadline.sources import shards as SH
from threadline.sources import visited_log as VL
from threadline.sources.tables import read_table

N_POSTS = 3
N_SUBMISSIONS = 3
DOCUMENTED_N_POSTS = 1000
TOP_K = 10
CRAWL_BUDGET = 100
#: Rounds of the memoryless crawl, which can cycle for ever.
UNPRUNED_ROUNDS = 4
#: Round after which the resumable crawl is stopped and started again.
RESUME_STOP_ROUND = 2


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def current_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the newest valid frontier file."""
    lists = _t(spark, tables_dir, "seed_lists")
    list_id = params.newest_list_id(lists)
    if list_id is None:
        return spark.createDataFrame([], COMMUNITIES)
    return FF.load_frontier(lists, list_id)


# -- archive -------------------------------------------------------------


def run_read_submissions(spark, tables_dir):
    return _t(spark, tables_dir, "submissions")


def run_project_posts(spark, tables_dir):
    return P.project_posts(_t(spark, tables_dir, "submissions"))


def run_posts_in_frontier(spark, tables_dir):
    return P.posts_in_frontier(_t(spark, tables_dir, "submissions"), current_frontier(spark, tables_dir))


def run_dedup_posts(spark, tables_dir):
    return P.dedup_posts(_t(spark, tables_dir, "submissions"))


def run_top_posts(spark, tables_dir):
    return P.top_posts(_t(spark, tables_dir, "submissions"), N_POSTS)


def run_top_posts_documented_limit(spark, tables_dir):
    keys = P.top_post_keys(_t(spark, tables_dir, "submissions"), DOCUMENTED_N_POSTS)
    return keys.select("community", F.col("rank").cast("int").alias("rank"), "id", "score")


def run_extract_links(spark, tables_dir):
    return P.extract_links(_t(spark, tables_dir, "submissions")).select("community", "id", "inner_urls")


def run_repeated_post_ids(spark, tables_dir):
    return P.repeated_post_ids(_t(spark, tables_dir, "submissions"))


def run_distinct_authors(spark, tables_dir):
    return _top_post_authors(_t(spark, tables_dir, "submissions"))


def run_recent_submissions(spark, tables_dir):
    return A.recent_submissions(_t(spark, tables_dir, "submissions"), None, N_SUBMISSIONS)


def _top_post_authors(submissions: DataFrame) -> DataFrame:
    return A.distinct_authors(P.top_post_authors(submissions, N_POSTS))


def run_author_histories(spark, tables_dir):
    subs = _t(spark, tables_dir, "submissions")
    authors = _top_post_authors(subs)
    return A.author_histories(A.recent_submissions(subs, authors, N_SUBMISSIONS), authors)


def run_community_graph_edges(spark, tables_dir):
    """Community -> community edges through the authors of top posts."""
    return _graph_edges(_t(spark, tables_dir, "submissions"))


def run_community_importance(spark, tables_dir):
    """How strongly the community graph leads to each community."""
    subs = _t(spark, tables_dir, "submissions")
    return importance.community_importance(subs.select("community").distinct(), _graph_edges(subs))


def run_covering_seeds(spark, tables_dir):
    """The fewest seeds from which a crawl reaches the whole archive."""
    subs = _t(spark, tables_dir, "submissions")
    return covering_seeds(subs.select("community").distinct(), _graph_edges(subs))


def run_community_keywords(spark, tables_dir):
    """The terms that set each community's posts apart from the archive."""
    return K.community_keywords(P.dedup_posts(_t(spark, tables_dir, "submissions")), TOP_K)


def _graph_edges(subs: DataFrame) -> DataFrame:
    top = P.top_post_authors(subs, N_POSTS).where(A.named()).select("community", "author").distinct()
    recent = A.recent_submissions(subs, top.select("author").distinct(), N_SUBMISSIONS)
    edges = top.withColumnRenamed("community", "source").join(
        recent.select("author", F.col("community").alias("target")), "author"
    )
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).cast("bigint").alias("weight"))


def run_community_name_variants(spark, tables_dir):
    """Community names that differ only by case or surrounding spaces."""
    return Q.community_name_variants(_t(spark, tables_dir, "submissions"))


def run_unmatched_seeds(spark, tables_dir):
    """Seeds of the feed that name no community, with likely spellings."""
    return Q.unmatched_seeds(_t(spark, tables_dir, "seed_feed"), _t(spark, tables_dir, "submissions"))


def run_author_activity_profile(spark, tables_dir):
    """How much each author posts, and how much of it in one community."""
    return Q.author_activity_profile(_t(spark, tables_dir, "submissions"))


def run_late_submissions(spark, tables_dir):
    """Posts stamped well before posts with nearby ids."""
    return Q.late_submissions(_t(spark, tables_dir, "submissions"))


def run_stale_communities(spark, tables_dir):
    """Visited communities whose top posts have changed since."""
    return Q.stale_communities(_t(spark, tables_dir, "visited_lines"), _t(spark, tables_dir, "submissions"), N_POSTS)


def run_related_communities(spark, tables_dir):
    """The communities that share most recent authors with each community."""
    recent = A.recent_submissions(_t(spark, tables_dir, "submissions"), None, N_SUBMISSIONS)
    return A.related_communities(recent)


# -- crawl state ---------------------------------------------------------


def run_load_visited(spark, tables_dir):
    return VL.load_visited(_t(spark, tables_dir, "visited_lines"))


def run_visited_line_rejects(spark, tables_dir):
    return VL.visited_line_rejects(_t(spark, tables_dir, "visited_lines"))


def run_load_author_cache(spark, tables_dir):
    return AL.load_author_cache(_t(spark, tables_dir, "author_log"))


def run_seed_list_validation(spark, tables_dir):
    return FF.seed_list_validation(_t(spark, tables_dir, "seed_lists"))


def run_load_frontier(spark, tables_dir):
    """Frontier of the newest file, falling back to the newest valid one."""
    lists = _t(spark, tables_dir, "seed_lists")
    list_id = params.newest_any_list_id(lists)
    fallback = params.newest_list_id(lists)
    if list_id is None:
        return spark.createDataFrame([], COMMUNITIES)
    return FF.load_frontier(lists, list_id, fallback)


def run_uncached_authors(spark, tables_dir):
    subs = _t(spark, tables_dir, "submissions")
    cache = _t(spark, tables_dir, "author_log").select("author").distinct()
    return A.uncached_authors(_top_post_authors(subs), cache)


def run_enrich_posts(spark, tables_dir):
    subs = _t(spark, tables_dir, "submissions")
    cache = AL.load_author_cache(_t(spark, tables_dir, "author_log"))
    posts = P.top_post_authors(subs, N_POSTS)
    return A.enrich_posts(posts, cache)


def run_merge_author_cache(spark, tables_dir):
    log = _t(spark, tables_dir, "author_log")
    k = params.latest_log_round(log)
    old = AL.load_author_cache(log.where(F.col("round_no") < k))
    fresh = AL.load_author_cache(log.where(F.col("round_no") == k))
    return A.merge_author_cache(old, fresh)


def run_discover_communities(spark, tables_dir):
    log = _t(spark, tables_dir, "author_log")
    k = params.latest_log_round(log)
    visited = VL.load_visited(_t(spark, tables_dir, "visited_lines"))
    return FR.discover_communities(FR.fresh_log_entries(log, k), visited)


def run_mark_visited(spark, tables_dir):
    visited = VL.load_visited(_t(spark, tables_dir, "visited_lines"))
    return FR.mark_visited(visited, current_frontier(spark, tables_dir))


def run_pending_frontier(spark, tables_dir):
    visited = VL.load_visited(_t(spark, tables_dir, "visited_lines"))
    return FR.pending_frontier(current_frontier(spark, tables_dir), visited)


def run_crawl_plan(spark, tables_dir):
    """The unvisited communities that together lead to the most authors not yet looked up."""
    subs = _t(spark, tables_dir, "submissions").join(run_load_visited(spark, tables_dir), "community", "left_anti")
    authors = P.top_post_authors(subs, DOCUMENTED_N_POSTS).where(A.named()).select("community", "author").distinct()
    return crawl_plan.crawl_plan(authors.join(run_load_author_cache(spark, tables_dir), "author", "left_anti"), CRAWL_BUDGET)


def run_pending_seeds(spark, tables_dir):
    """Arrived seeds not yet visited, with first arrival and arrival count."""
    feed = _t(spark, tables_dir, "seed_feed")
    visited = VL.load_visited(_t(spark, tables_dir, "visited_lines"))
    per_name = feed.groupBy("community").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).cast("bigint").alias("arrivals")
    )
    return per_name.join(visited, "community", "left_anti")


# -- shards and corpus ---------------------------------------------------


def run_ingest_post_shards(spark, tables_dir):
    run = new_run_dir(spark, "ingest")
    posts, _ = SH.ingest_to_tables(_t(spark, tables_dir, "post_lines"), f"{run}/posts", f"{run}/rejects")
    return posts


def run_post_line_rejects(spark, tables_dir):
    return SH.post_line_rejects(_t(spark, tables_dir, "post_lines"))


def run_shard_replay_report(spark, tables_dir):
    """Per shard: round, lines, kept posts, rejected lines and replayed lines."""
    return Q.shard_replay_report(_t(spark, tables_dir, "post_lines"))


def run_merge_post_corpus(spark, tables_dir):
    """Upsert the posts of all landed rounds into a corpus."""
    run = new_run_dir(spark, "corpus")
    posts, _ = SH.ingest_to_tables(_t(spark, tables_dir, "post_lines"), f"{run}/posts", f"{run}/rejects")
    rounds = posts.withColumn("last_round", round_from_shard(F.col("shard")))
    merge_rounds(f"{run}/corpus", rounds.where(F.col("last_round").isNotNull()))
    return read_corpus(spark, f"{run}/corpus")


# -- search --------------------------------------------------------------


def archive_index(spark, tables_dir, store: bool = True) -> S.SearchIndex:
    """The search index of the archive, stored in files that are each ordered by term."""
    docs = S.index_documents(_t(spark, tables_dir, "submissions"))
    return _stored_index(spark, docs, "index") if store else S.build_index(docs)


def crawled_index(spark, tables_dir) -> S.SearchIndex:
    """The search index of the crawl's own output shards."""
    posts = SH.ingest_post_shards(_t(spark, tables_dir, "post_lines"))
    return _stored_index(spark, S.index_documents(posts), "crawled-index")


def _stored_index(spark, docs: DataFrame, label: str) -> S.SearchIndex:
    run = new_run_dir(spark, label)
    documents = materialize(docs, f"{run}/documents")
    # A post's postings stay together: within a file, the order lets searches skip other terms, so nothing is shuffled.
    S.build_index(documents).postings.sortWithinPartitions("term", "id").write.mode("overwrite").parquet(f"{run}/postings")
    derived = S.index_from_postings(spark.read.parquet(f"{run}/postings"), documents)
    derived.terms.orderBy("term").write.mode("overwrite").parquet(f"{run}/terms")
    derived.stats.write.mode("overwrite").parquet(f"{run}/stats")
    return S.SearchIndex(
        spark.read.parquet(f"{run}/postings"),
        spark.read.parquet(f"{run}/terms"),
        spark.read.parquet(f"{run}/stats"),
        documents,
    )


def run_build_search_index(spark, tables_dir):
    return archive_index(spark, tables_dir).postings.select("term", "id", "tf", "dl")


def run_index_terms(spark, tables_dir):
    return archive_index(spark, tables_dir, store=False).terms


def run_index_stats(spark, tables_dir):
    return S.corpus_stats(S.index_documents(_t(spark, tables_dir, "submissions")))


def run_bm25_scores(spark, tables_dir):
    return S.bm25_scores(archive_index(spark, tables_dir), _t(spark, tables_dir, "search_requests"))


def _ranked(spark, tables_dir, mode: str, k: int | None = None) -> DataFrame:
    query = params.most_asked_query(_t(spark, tables_dir, "search_requests"))
    return S.ranked_matches(archive_index(spark, tables_dir), query, mode, k)


def run_rank_relevance(spark, tables_dir):
    return _ranked(spark, tables_dir, "relevance")


def run_rank_upvotes(spark, tables_dir):
    return _ranked(spark, tables_dir, "upvotes")


def run_rank_combined(spark, tables_dir):
    return _ranked(spark, tables_dir, "combined")


def run_top_results(spark, tables_dir):
    return S.top_results(_ranked(spark, tables_dir, DEFAULT_MODE, TOP_K), TOP_K)


def run_search_requests_top10(spark, tables_dir):
    return S.search_batch(archive_index(spark, tables_dir), _t(spark, tables_dir, "search_requests"), TOP_K)


def run_phrase_search(spark, tables_dir):
    """The best posts for every request that quotes a phrase."""
    return phrase_search.phrase_search(archive_index(spark, tables_dir), _t(spark, tables_dir, "search_requests"), TOP_K)


def run_search_hit_counts(spark, tables_dir):
    return S.hit_counts(archive_index(spark, tables_dir), _t(spark, tables_dir, "search_requests"))


def run_suggest_spellings(spark, tables_dir):
    """The closest indexed word for every searched word that the index lacks."""
    return spelling.suggest_spellings(_t(spark, tables_dir, "search_requests"), run_index_terms(spark, tables_dir))


def run_refresh_search_index(spark, tables_dir):
    """Apply the landed rounds to a stored index, one by one, and return what each changed."""
    run = new_run_dir(spark, "live-index")
    posts = SH.ingest_post_shards(_t(spark, tables_dir, "post_lines")).withColumn("round", round_from_shard(F.col("shard")))
    posts.where("round is not null").write.partitionBy("round").parquet(f"{run}/posts")
    landed = spark.read.parquet(f"{run}/posts")
    store = IndexStore(spark, f"{run}/index")
    for row in landed.select("round").distinct().orderBy("round").collect():
        store.apply_round(landed.where(F.col("round") == row["round"]), row["round"])
    return store.changes()


def run_index_crawled_posts(spark, tables_dir):
    return crawled_index(spark, tables_dir).postings.select("term", "id", "tf", "dl")


def run_search_crawled_posts(spark, tables_dir):
    index = crawled_index(spark, tables_dir)
    return S.search_batch(index, _t(spark, tables_dir, "search_requests"), TOP_K, with_details=False)


# -- crawls --------------------------------------------------------------


def run_top_posts_with_histories(spark, tables_dir):
    subs = _t(spark, tables_dir, "submissions")
    empty_names = spark.createDataFrame([], COMMUNITIES)
    empty_cache = spark.createDataFrame([], AUTHOR_CACHE)
    result = C.crawl_round(subs, current_frontier(spark, tables_dir), empty_names, empty_cache, N_POSTS, N_SUBMISSIONS)
    return result.posts


def run_crawl_round(spark, tables_dir):
    """One hop from the current frontier with the logged crawl state.

    Writes the round's posts as JSON Lines, its new cache records, the next
    frontier file and, last, the visited log; returns the posts.
    """
    subs = _t(spark, tables_dir, "submissions")
    visited = VL.load_visited(_t(spark, tables_dir, "visited_lines"))
    log = _t(spark, tables_dir, "author_log")
    cache = AL.load_author_cache(log)
    round_no = params.latest_log_round(log) + 1
    frontier = current_frontier(spark, tables_dir)
    run = new_run_dir(spark, "round")
    pending = materialize(FR.pending_frontier(frontier, visited), f"{run}/pending")
    pending_count = pending.count()
    source = C.scoped_source(subs, pending, cache, N_POSTS, N_SUBMISSIONS, pending_count)
    result = C.expand_round(source, pending, visited, cache, pending_count)
    posts = materialize(result.posts, f"{run}/posts")
    SH.write_posts_jsonl(posts, f"{run}/shards", round_no)
    AL.write_author_cache_log(result.fresh, f"{run}/author_log", round_no)
    FF.write_frontier_file(result.next_frontier, f"{run}/frontier.json")
    VL.write_visited_log(pending, f"{run}/visited/round={round_no:03d}")
    return posts


def _snowball(spark, tables_dir, run_dir=None, max_rounds=None) -> tuple[DataFrame, C.CrawlRun]:
    subs = _t(spark, tables_dir, "submissions")
    seeds = params.feed_seeds(_t(spark, tables_dir, "seed_feed"))
    run_dir = run_dir or new_run_dir(spark, "snowball")
    posts = C.snowball_crawl(subs, seeds, run_dir, max_rounds, N_POSTS, N_SUBMISSIONS)
    return posts, C.CrawlRun(spark, run_dir)


def run_snowball_crawl(spark, tables_dir):
    """Snowball crawl from the feed's seeds until the frontier is empty."""
    return _snowball(spark, tables_dir)[0]


def run_resumed_crawl(spark, tables_dir):
    """The snowball crawl stopped after a round and resumed from its state."""
    run_dir = new_run_dir(spark, "resumed")
    _snowball(spark, tables_dir, run_dir, max_rounds=RESUME_STOP_ROUND)
    return _snowball(spark, tables_dir, run_dir)[0]


def run_crawl_round_stats(spark, tables_dir):
    return _snowball(spark, tables_dir)[1].round_stats()


def run_community_first_round(spark, tables_dir):
    return _snowball(spark, tables_dir)[1].first_rounds()


def run_crawl_outbound_links(spark, tables_dir):
    return C.outbound_links(_snowball(spark, tables_dir)[0])


def run_discovery_trail(spark, tables_dir):
    """How a crawl from the first usable frontier file found each community."""
    lists = _t(spark, tables_dir, "seed_lists")
    seeds = FF.load_frontier(lists, params.first_list_id(lists) or "")
    run_dir = new_run_dir(spark, "trail")
    C.snowball_crawl(_t(spark, tables_dir, "submissions"), seeds, run_dir, None, N_POSTS, N_SUBMISSIONS)
    return discovery_trail(C.CrawlRun(spark, run_dir))


def run_seed_list_crawl(spark, tables_dir):
    """Crawl from the newest usable frontier file, by the file precedence rule.

    The newest valid file is tried first, the one before it is the
    fallback, and there is no default list.  Records the source that
    supplied the seeds and writes the final frontier back as a sorted array.
    """
    lists = _t(spark, tables_dir, "seed_lists")
    list_id = params.newest_list_id(lists)
    fallback = params.newest_list_id(lists, skip=1)
    run_dir = new_run_dir(spark, "seed-list")
    chosen = materialize(FF.choose_frontier(lists, list_id or "", fallback), f"{run_dir}/seed_source")
    seeds = chosen.select(F.explode("names").alias("community")).distinct()
    subs = _t(spark, tables_dir, "submissions")
    posts = C.snowball_crawl(subs, seeds, run_dir, None, N_POSTS, N_SUBMISSIONS)
    run = C.CrawlRun(spark, run_dir)
    last = max(run.completed_rounds())
    FF.write_frontier_file(run.frontier(last + 1), f"{run_dir}/frontier.json")
    return posts


def run_unpruned_crawl(spark, tables_dir):
    subs = _t(spark, tables_dir, "submissions")
    seeds = params.feed_seeds(_t(spark, tables_dir, "seed_feed"))
    return C.unpruned_crawl(subs, seeds, new_run_dir(spark, "unpruned"), UNPRUNED_ROUNDS, N_POSTS, N_SUBMISSIONS)


def run_unpruned_frontier_sequence(spark, tables_dir):
    subs = _t(spark, tables_dir, "submissions")
    seeds = params.feed_seeds(_t(spark, tables_dir, "seed_feed"))
    run_dir = new_run_dir(spark, "unpruned")
    C.unpruned_crawl(subs, seeds, run_dir, UNPRUNED_ROUNDS, N_POSTS, N_SUBMISSIONS)
    return C.unpruned_frontiers(run_dir, spark, subs)


# -- writers -------------------------------------------------------------


def run_write_posts_jsonl(spark, tables_dir):
    """Write the current frontier's enriched posts as round 1's shard."""
    posts = run_top_posts_with_histories(spark, tables_dir)
    run = new_run_dir(spark, "shards")
    out = SH.write_posts_jsonl(posts, f"{run}/posts", 1)
    return spark.read.text(out).select(F.lit(1).alias("round"), F.col("value").alias("line"))


def run_write_author_cache_log(spark, tables_dir):
    histories = run_author_histories(spark, tables_dir)
    run = new_run_dir(spark, "author-log")
    AL.write_author_cache_log(histories, f"{run}/author_log", 1)
    return AL.read_author_cache_log(spark, f"{run}/author_log").select("author", "communities", "round_no")


def run_write_visited_log(spark, tables_dir):
    run = new_run_dir(spark, "visited-log")
    return VL.write_visited_log(current_frontier(spark, tables_dir), f"{run}/visited/round=001")


def run_write_frontier_file(spark, tables_dir):
    run = new_run_dir(spark, "frontier")
    return FF.write_frontier_file(run_discover_communities(spark, tables_dir), f"{run}/frontier.json")


def run_posts_jsonl_roundtrip(spark, tables_dir):
    posts = run_top_posts_with_histories(spark, tables_dir)
    run = new_run_dir(spark, "roundtrip")
    SH.write_posts_jsonl(posts, f"{run}/posts", 1)
    back = SH.ingest_post_shards(SH.read_post_shards(spark, f"{run}/posts"))
    return back.select(*POSTS_COLUMNS)


def run_compact_visited_log(spark, tables_dir):
    run = new_run_dir(spark, "compact")
    names = VL.load_visited(_t(spark, tables_dir, "visited_lines"))
    return VL.write_visited_log(names, f"{run}/visited", mode="overwrite")
