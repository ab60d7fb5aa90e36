"""Related repositories against plain counting of common stargazers."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from compare import assert_same
from eventlens.operators import related
from eventlens.plans import jobs

EVENT = "type string, actor struct<id bigint, login string>, repo struct<id bigint>"


@pytest.mark.parametrize("folder,views", [("data_dir", "duck"), ("odd_dir", "duck_odd")])
@pytest.mark.parametrize("busy", [3, related.BUSY])
def test_matches_sql(spark, request, folder, views, busy):
    events = jobs.events(spark, request.getfixturevalue(folder))
    assert_same(related.related_repositories(events, busy=busy), request.getfixturevalue(views), related.RELATED_REPOSITORIES_SQL)


def counted(stars: set, k: int) -> set:
    fans = defaultdict(set)
    for account, repo in stars:
        fans[repo].add(account)
    found = set()
    for repo, own in fans.items():
        scores = [(-len(own & theirs) / len(own | theirs), -len(own & theirs), other)
                  for other, theirs in fans.items() if other != repo and own & theirs]
        found |= {(repo, rank, other, -shared, -score) for rank, (score, shared, other) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("seed", range(4))
def test_busy_accounts_lose_nothing(spark, seed):
    """One account stars everything, some star much; ties are everywhere."""
    rng = random.Random(seed)
    stars = {(0, repo) for repo in range(40)}
    stars |= {(account, repo) for account in range(1, 5) for repo in range(40) if rng.random() < 0.4}
    stars |= {(account, rng.randrange(40)) for account in range(5, 60) for _ in range(rng.randrange(4))}
    rows = [("WatchEvent", (account, rng.choice([None, "a"])), (repo,)) for account, repo in stars]
    rows += rows[:30] + [("WatchEvent", (99, "x[bot]"), (repo,)) for repo in range(40)]
    rows += [("ForkEvent", (98, "a"), (1,)), ("WatchEvent", None, (1,)), ("WatchEvent", (97, "a"), None)]
    events = spark.createDataFrame(rows, EVENT)
    for busy in (2, 8, 1000):
        assert set(map(tuple, related.related_repositories(events, k=3, busy=busy).collect())) == counted(stars, 3)


def test_no_stars(spark):
    assert related.related_repositories(spark.createDataFrame([], EVENT)).count() == 0
