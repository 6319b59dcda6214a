"""Related groups against counting each pair. Memberships are made up for the test."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from meetpulse.operators.related import most_related
from meetpulse.plans.groups import related_groups
from tests import feed_oracle
from tests.compare import duck
from tests.conftest import tables
from tests.shuffles import shuffled_bytes


def brute_force(memberships, most=5):
    groups, shared = defaultdict(set), Counter()
    for member, group in memberships:
        if member is not None and group is not None:
            groups[member].add(group)
    for joined in groups.values():
        for a, b in combinations(joined, 2):
            shared[a, b] += 1
            shared[b, a] += 1
    ranked = defaultdict(list)
    for (a, b), n in shared.items():
        ranked[a].append((-n, b))
    return {(a, rank, b, -n) for a, found in ranked.items()
            for rank, (n, b) in enumerate(sorted(found)[:most], 1)}


def test_related_groups_of_the_feed(spark):
    d = tables("sf0.01")
    archive = duck(d, 'SELECT member.member_id AS m, "group".group_id AS g FROM rsvps')
    rows = [(r["m"], r["g"]) for r in archive] + [
        (r["member_id"], r["group_id"]) for r in feed_oracle.records(d)]
    assert {tuple(r) for r in related_groups(spark, d).collect()} == brute_force(rows)


def test_a_member_of_thousands_of_groups(spark):
    pick = random.Random(3)
    rows = [(1, g) for g in range(2_000)] * 2 + [(None, 5), (7, None), (8, 3)]
    rows += [(pick.randrange(2, 60), pick.randrange(2_000)) for _ in range(3_000)]
    found = most_related(spark.createDataFrame(rows, "member_id bigint, group_id bigint"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_busy_members_do_not_pair_all_their_groups(spark, tmp_path):
    """Eight members are in nearly all groups, and hundreds of others in two to four."""
    pick = random.Random(5)
    rows = [(m, g) for m in range(8) for g in range(800) if pick.random() < 0.9]
    rows += [(m, g) for m in range(8, 1_200) for g in pick.sample(range(800), pick.randint(2, 4))]
    path = str(tmp_path / "memberships")
    spark.createDataFrame(rows, "member_id bigint, group_id bigint").write.parquet(path)
    found = most_related(spark.read.parquet(path))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)
    # Counting all pairs of groups would shuffle over 10 million bytes.
    assert shuffled_bytes(found) < 5_000_000
