"""Connected groups of similar items that share hash buckets.

Items that fall into one bucket are only candidates.  Comparing all pairs of a
bucket is quadratic, so the work is done in two passes that together miss no
connection between bucket mates:

1. every member is compared with the leader of its bucket, a member picked by one of
   ``LEADERS`` hashes, so that a large group has that many leaders in all its buckets; this
   joins nearly all truly similar items after one linear pass;
2. in the buckets that still hold several groups, each member outside the
   largest group is compared with the members of the other groups.  Edited copies share
   nearly all their buckets; each row carries the item's first few buckets, by which most
   repeats of a pair are told before they are made.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.operators.graph import connected_components
from daylake.session import Steps, saved


LEADERS = 2
# Buckets of an item that its rows carry in the second pass.
CARRIED = 8
# Parts in which the buckets of the second pass are compared, one after the other.
ROUNDS = 4
# Pairs decided by one task.
PAIRS_AT_ONCE = 20_000


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_groups(rows: DataFrame, sketches: DataFrame, plausible: Callable[[Column, Column], Column],
                   texts: Callable[[DataFrame], DataFrame], similar: Callable[[pd.Series, pd.Series], pd.Series]) -> DataFrame:
    """Label items with the least item of their connected group.

    ``rows`` has one row per item and bucket: ``key`` (the bucket) and ``node`` (the
    item); ``sketches`` has ``node`` and ``sketch``.  ``plausible(sketch, sketch)`` is
    a cheap test that no similar pair fails.  ``texts(nodes)`` gives ``node, text`` for
    the items in a table of ``node``, and ``similar`` decides on two columns of such texts.
    Returns ``node, component`` for the items that share a bucket with another.
    """
    decide = F.pandas_udf(similar, "boolean")
    steps = Steps(rows.sparkSession)
    leaders = steps.saved(rows.groupBy("key").agg(F.min_by("node", F.xxhash64("node", F.pmod("key", F.lit(LEADERS)))).alias("leader"),
                                                 F.min("node").alias("low"), F.max("node").alias("high"), (F.count(F.lit(1)) > 2).alias("many"))
                          .where("low < high").select("key", "leader", "many"), "leaders")
    members = steps.saved(rows.join(leaders, "key"), "members")
    nodes = steps.saved(members.select("node").distinct(), "nodes")
    sketches = steps.saved(sketches.join(nodes, "node", "left_semi"), "sketches")
    sketch = lambda name: sketches.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = steps.saved(pairs, "pairs")
        wanted = steps.saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "wanted")
        contents = steps.saved(texts(wanted), "contents")
        # Pairs are small but slow to decide, so their number and not their size sets the number of tasks.
        tasks = max(pairs.sparkSession.sparkContext.defaultParallelism, pairs.count() // PAIRS_AT_ONCE)
        pairs = pairs.repartition(tasks, "a", "b")
        side = lambda name: contents.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("b"), "b").join(side("a"), "a").where(decide("text_a", "text_b")).select("a", "b").distinct()

    # Similar items share many buckets, so pairs are made distinct before they get their sketches.
    first = (members.where("node != leader").select(*_pairs(F.col("node"), F.col("leader"))).distinct()
             .join(sketch("a"), "a").join(sketch("b"), "b").where(plausible(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b"))
    links = steps.saved(confirm(first), "links")
    labels = steps.saved(connected_components(nodes, links), "labels")

    # The first pass has decided buckets of two.
    grouped = members.where("many").select("key", "node").join(labels, "node")
    sizes = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (sizes.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.min("component").alias("low"),
                                      F.max("component").alias("high"))
             .where("low < high").select("key", "main"))
    open_ = steps.saved(grouped.join(split, "key"), "open")
    firsts = open_.groupBy("node").agg(F.slice(F.array_sort(F.collect_list("key")), 1, CARRIED).alias("firsts"))
    described = steps.saved(firsts.join(sketches, "node"), "described")
    side = lambda members, name: members.select("key", F.col("node").alias(name), F.col("component").alias(f"c{name}"),
                                                F.col("sketch").alias(f"s{name}"), F.col("firsts").alias(f"f{name}"))
    # A pair with an earlier bucket in common is made there.
    earlier = F.array_min(F.array_intersect("fx", "fy")) < F.col("key")

    def across(rows: DataFrame) -> DataFrame:
        return (side(rows.where("component != main"), "x").join(side(rows, "y"), "key")
                .where((F.col("cx") != F.col("cy")) & plausible(F.col("sx"), F.col("sy")) & ~F.coalesce(earlier, F.lit(False)))
                .select(*_pairs(F.col("x"), F.col("y"))).distinct())

    # Rows with sketches are large: a part of the buckets at a time keeps the shuffled files small.
    rest = [steps.saved(across(open_.where(F.pmod("key", F.lit(ROUNDS)) == i).join(described, "node")), "across") for i in range(ROUNDS)]
    rest = functools.reduce(DataFrame.unionByName, rest).distinct()
    more = steps.saved(confirm(rest), "links")
    if not more.isEmpty():
        # Link the groups themselves: each group is represented by its least item.
        name = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        bridges = more.join(name("a"), "a").join(name("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        merged = connected_components(labels.select(F.col("component").alias("node")), bridges)
        labels = (labels.join(merged.select(F.col("node").alias("component"), F.col("component").alias("top")), "component")
                  .select("node", F.col("top").alias("component")))
    labels = saved(labels, "labels")
    steps.remove()
    return labels
