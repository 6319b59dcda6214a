"""Groups that share members.

Someone in thousands of groups makes millions of pairs, nearly all of which share hardly
anyone else. So each group first gets a bound, a number of shared members that its last
place is sure to reach, and pairs below it are dropped as they are met.

To judge a pair at once, each group carries marks, a row of bits. The busiest members have
a bit of their own, so common bits count them exactly. All others share the second half of
the bits, which gives the most that a pair can have in common there; pairs that may reach
the bound are then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.session import ensure_checkpoint_dir

#: 64-bit words of marks for the busiest members, and again for all others.
WORDS = 8
BUSIEST = 64 * WORDS
#: Groups of one member that are paired with others at a time.
LIST_GROUPS = 1000
#: Of each member's groups, how many of the largest are tried to find the bounds.
TRIED_GROUPS = 16


def distinct_memberships(memberships: DataFrame) -> DataFrame:
    """``member_id, group_id, groups, bit`` of everyone in several groups, computed once.

    ``groups`` is how many the member is in, ``bit`` their place in a group's marks.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    distinct = memberships.select("member_id", "group_id").where(
        "member_id is not null and group_id is not null").distinct().checkpoint()
    members = distinct.groupBy("member_id").agg(F.count("*").alias("groups")).where("groups > 1")
    order = Window.orderBy(F.desc("groups"), "member_id")
    busiest = (members.orderBy(F.desc("groups"), "member_id").limit(BUSIEST)
               .select("member_id", (F.row_number().over(order) - 1).alias("place")))
    shared_bit = BUSIEST + F.pmod(F.xxhash64("member_id"), F.lit(BUSIEST)).cast("int")
    return (distinct.join(members, "member_id").join(F.broadcast(busiest), "member_id", "left")
            .select("member_id", "group_id", "groups", F.coalesce("place", shared_bit).alias("bit"))
            .checkpoint())


def group_marks(distinct: DataFrame) -> DataFrame:
    """``group_id, marks``: the bits of a group's members, and how many ``others`` have no bit left."""
    words = [F.bit_or(F.expr(f"if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L)")).alias(f"w{i}")
             for i in range(2 * WORDS)]
    others = F.count_if(F.col("bit") >= BUSIEST)
    bits = sum((F.bit_count(f"w{i}") for i in range(WORDS, 2 * WORDS)), F.lit(0))
    return (distinct.groupBy("group_id").agg(*words, others.alias("others"))
            .select("group_id", F.struct(*(f"w{i}" for i in range(2 * WORDS)),
                                         (F.col("others") - bits).alias("others")).alias("marks")))


def _common_bits(a: str, b: str, words: range) -> Column:
    return sum((F.bit_count(F.col(f"{a}.w{i}").bitwiseAND(F.col(f"{b}.w{i}"))) for i in words), F.lit(0))


def _busier_members() -> Column:
    """How many members of the group are busier than the one with this ``bit``."""
    return sum((F.expr(f"bit_count(marks.w{i} & case when bit div 64 > {i} then -1L "
                       f"when bit div 64 = {i} then ~shiftleft(-1L, bit % 64) else 0L end)")
                for i in range(WORDS)), F.lit(0))


def last_places(distinct: DataFrame, most: int) -> DataFrame:
    """``group_id, least, last_id``: a related group that the last of the ``most`` best is no worse than.

    It comes from counting only the largest groups of each member, and those with the
    smallest ids, which win ties. Groups with fewer relations have no row.
    """
    sizes = distinct.groupBy("group_id").agg(F.count("*").alias("members"))
    of_member = Window.partitionBy("member_id")
    known = (distinct.join(sizes, "group_id")
             .select("member_id", F.col("group_id").alias("related_group_id"), "members"))
    largest = known.withColumn("nth", F.row_number().over(
        of_member.orderBy(F.desc("members"), "related_group_id"))).where(F.col("nth") <= TRIED_GROUPS)
    first = known.withColumn("nth", F.row_number().over(
        of_member.orderBy("related_group_id"))).where(F.col("nth") <= most + 1)
    tried = largest.unionByName(first).select("member_id", "related_group_id").distinct()
    counts = (distinct.join(tried, "member_id").where("group_id != related_group_id")
              .groupBy("group_id", "related_group_id").agg(F.count("*").alias("least")))
    order = Window.partitionBy("group_id").orderBy(F.desc("least"), "related_group_id")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == most)
            .select("group_id", "least", F.col("related_group_id").alias("last_id")))


def shared_members(distinct: DataFrame, last: DataFrame) -> DataFrame:
    """``group_id, related_group_id, shared_members`` of all pairs that may be as good as ``last``.

    The counts are exact. A member's groups are dealt into lists that are spread over all
    tasks, so someone in thousands of groups is no task's burden.
    """
    marked = (distinct.join(group_marks(distinct), "group_id")
              .withColumn("lists", F.ceil(F.col("groups") / LIST_GROUPS)))
    # Groups that share only some of the busiest members must share one besides the
    # `least - 1` busiest of this group, so those needn't be followed.
    asked = (marked.join(last, "group_id", "left")
             .withColumn("least", F.coalesce("least", F.lit(1)))
             .where((F.col("bit") >= BUSIEST) | (_busier_members() >= F.col("least") - 1))
             .withColumn("list", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lists") - 1)))
             .select("member_id", "list", "group_id", "bit", "least", "last_id", "marks"))
    listed = marked.select("member_id", F.pmod(F.xxhash64("group_id"), F.col("lists")).alias("list"),
                           F.col("group_id").alias("related_group_id"), F.col("marks").alias("related"))
    busiest = _common_bits("marks", "related", range(WORDS))
    others = (_common_bits("marks", "related", range(WORDS, 2 * WORDS))
              + F.least("marks.others", "related.others"))
    needed = F.col("least") + F.when(F.col("related_group_id") > F.col("last_id"), 1).otherwise(0)
    is_other = F.col("bit") >= BUSIEST
    return (asked.join(listed, ["member_id", "list"])
            .where((F.col("group_id") != F.col("related_group_id"))
                   & (busiest + F.when(is_other, others).otherwise(0) >= needed))
            .select("group_id", "related_group_id", busiest.alias("busiest"), is_other.alias("other"))
            .groupBy("group_id", "related_group_id")
            .agg((F.max("busiest") + F.count_if("other")).alias("shared_members")))


def most_related(memberships: DataFrame, most: int = 5) -> DataFrame:
    """For each group, the groups that share the most members with it, the best first."""
    distinct = distinct_memberships(memberships)
    found = shared_members(distinct, last_places(distinct, most))
    order = Window.partitionBy("group_id").orderBy(F.desc("shared_members"), "related_group_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("group_id", "rank", "related_group_id", "shared_members"))
