"""The crawl plan against choosing one community after another.  The names are made up."""

import random

import pytest

from threadline.operators import crawl_plan


def one_by_one(authors, budget):
    found, plan = set(), []
    while len(plan) < budget:
        new, name = min(((-len(a - found), c) for c, a in authors.items()), default=(0, ""))
        if not new:
            break
        found |= authors[name]
        plan.append((len(plan) + 1, name, -new, len(authors[name])))
    return plan


@pytest.mark.parametrize(("ahead", "budget"), [(1, 6), (3, 100), (200, 100), (200, 4)])
def test_plan_equals_single_choices(spark, monkeypatch, ahead, budget):
    monkeypatch.setattr(crawl_plan, "AHEAD", ahead)
    pick = random.Random(ahead)
    authors = {f"c{i}é": {f"a{int(pick.random() ** 2 * 40)}" for _ in range(pick.randint(1, 12))} for i in range(30)}
    authors |= {"same": authors["c1é"], "Same": authors["c1é"]}
    df = spark.createDataFrame([(c, a) for c, names in authors.items() for a in names], "community string, author string")
    assert sorted(map(tuple, crawl_plan.crawl_plan(df, budget).collect())) == one_by_one(authors, budget)


def test_nothing_to_choose(spark):
    assert crawl_plan.crawl_plan(spark.createDataFrame([], "community string, author string")).collect() == []
