"""Failed writes and unreadable files never lose what is stored."""

import pytest

from tests.small_tables import graph_submissions
from threadline.plans import crawl as C
from threadline.runtime import check_shared, read_if_present
from threadline.sources.shards import read_post_shards


def test_failed_arrival_leaves_the_discovered_frontier(spark, scratch, monkeypatch):
    run = C.CrawlRun(spark, f"{scratch}/crawl")
    run.initialize(spark.createDataFrame([("beta",), ("gamma",)], "community string"), None, None)
    arriving = spark.createDataFrame([("zeta",), ("beta",)], "community string")
    write = C.CrawlRun._write

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(C.CrawlRun, "_write", fail)
    with pytest.raises(OSError):
        run.add_to_frontier(1, arriving)
    monkeypatch.setattr(C.CrawlRun, "_write", write)
    assert sorted(r[0] for r in run.frontier(1).collect()) == ["beta", "gamma"]
    for _ in range(2):  # a replay stores the same names again
        run.add_to_frontier(1, arriving)
        assert sorted(r[0] for r in run.frontier(1).collect()) == ["beta", "gamma", "zeta"]


def test_only_a_missing_table_counts_as_none(spark, scratch):
    assert read_if_present(spark, f"{scratch}/none") is None
    with open(f"{scratch}/part-0.parquet", "w") as file:
        file.write("not a table, made up for this test")
    with pytest.raises(Exception):
        read_if_present(spark, scratch).collect()


def test_shards_keep_all_lines_when_the_split_size_changes(spark, scratch):
    spark.range(5000).selectExpr("concat('line ', id)").coalesce(1).write.mode("overwrite").text(f"{scratch}/shards")
    lines = read_post_shards(spark, f"{scratch}/shards")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert sorted(r["line_no"] for r in lines.collect()) == list(range(1, 5001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("folder", ["file:/data/warehouse", "file:///data/warehouse"])
def test_a_cluster_needs_a_shared_folder(folder):
    check_shared("local[4]", folder)
    check_shared("yarn", "hdfs://store/warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        check_shared("yarn", folder)
