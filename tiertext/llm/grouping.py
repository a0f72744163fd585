"""Groups of similar items from buckets of candidates, without all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiertext.llm.common import stored

MORE_PIVOTS = 64


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (id, component) for each linked id.

    The component is the smallest id.  Alternating star contractions attach all
    neighbours of an id to the smallest of them; an id with very many links is
    only aggregated and joined, never gathered.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = stored(small.select("a", F.col("least").alias("b"))
                       .union(small.where("b <> least").select("b", "least")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (bucket, id) of buckets with more than one member, stored."""
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return stored(members.join(shared, "bucket").select("bucket", "id"), "shared-buckets")


def similar_groups(members: DataFrame, similar: Callable[[DataFrame], DataFrame],
                   traits: Callable[[DataFrame], DataFrame] | None = None,
                   possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of similar items: (id, component) for each item that is like another one.

    ``members`` has a row (bucket, id) for every bucket that an item is in; only
    items that share a bucket can be similar.  ``similar`` takes pairs (a, b) and
    returns those that are.  First the members of a bucket are compared with one
    of them, its pivot, which is enough for a bucket full of copies.  Buckets that
    still hold several groups go on with ``MORE_PIVOTS`` pivots.  At last every
    member outside a bucket's largest group is compared with all members of other
    groups, so no link between groups is missed.

    Pivots come first in one order of all items, so a group that fills many
    buckets has the same pivot in most of them.  Items that meet the most others in
    their buckets lead it: edited copies are more like their original than like each
    other.  ``known`` is the turn of the first item that the member is known to be
    joined to by links; members that know the same one are in one group.  The full
    groups are worked out once, from all links.

    After the first pivots, ``traits`` may give a struct ``traits`` for each remaining
    id.  Pairs whose traits are not ``possible`` for similar items are left out then.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    met = members.join(sizes, "bucket").groupBy("id").agg(F.sum("n").alias("met"))
    turn = F.struct((-F.col("met")).alias("met"), F.xxhash64("id").alias("draw"), "id")
    members = members.join(met, "id").select("bucket", "id", turn.alias("turn"), F.lit(False).alias("used"), turn.alias("known"))
    links, known_traits = [], None
    for slots in (1, MORE_PIVOTS):
        pivots = stored(
            members.where("not used").groupBy("bucket", F.pmod(F.xxhash64("id", F.lit(slots)), F.lit(slots)).alias("slot"))
            .agg(F.min_by(F.struct("id", "known"), "turn").alias("pivot")).select("bucket", "pivot.id", "pivot.known"), "pivots")
        links.append(stored(similar(_pairs(members, pivots, known_traits, possible)), "similar-pairs"))
        members = stored(_unsettled(members, pivots, links[-1]), "bucket-members")
        if traits and known_traits is None:
            known_traits = stored(traits(members.select("id").distinct()).select("id", "traits"), "traits")
    largest = (members.groupBy("bucket", "known").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("known", F.struct("n", "known")).alias("largest")))
    others = members.where("not used").join(largest, "bucket").where("known <> largest").select("bucket", "id", "known")
    links.append(stored(similar(_pairs(members, others, known_traits, possible)), "similar-pairs"))
    return components(reduce(DataFrame.union, links))


def _pairs(members: DataFrame, pivots: DataFrame, traits: DataFrame | None = None,
           possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Pairs (a, b) of a member and a pivot of its bucket that are not yet known to be in one group.

    Two pivots are a pair once, not in both orders.
    """
    kept = F.col("known") != F.col("pivot_known")
    if traits is not None:
        members, pivots = members.join(traits, "id"), pivots.join(traits.withColumnRenamed("traits", "pivot_traits"), "id")
        kept &= possible(F.col("traits"), F.col("pivot_traits"))
    pivots = pivots.withColumnsRenamed({"id": "pivot", "known": "pivot_known"})
    return (members.join(pivots, "bucket").where(kept)
            .groupBy(F.least("id", "pivot"), F.greatest("id", "pivot")).agg(F.min(F.struct(F.col("id").alias("a"), F.col("pivot").alias("b"))).alias("pair"))
            .select("pair.*"))


def _unsettled(members: DataFrame, pivots: DataFrame, links: DataFrame) -> DataFrame:
    """The members with what they know after new links, without buckets that have nothing left to compare."""
    names = pivots.select(F.col("id").alias("b"), "known").distinct()
    heard = (links.union(links.select("b", "a")).join(names, "b")
             .groupBy(F.col("a").alias("id")).agg(F.min("known").alias("heard")))
    now = pivots.select("bucket", "id", F.lit(True).alias("now"))
    left = (members.join(now, ["bucket", "id"], "left").join(heard, "id", "left")
            .select("bucket", "id", "turn", (F.col("used") | F.col("now").isNotNull()).alias("used"),
                    F.least("heard", "known").alias("known")))
    buckets = (left.groupBy("bucket").agg(F.min("known").alias("low"), F.max("known").alias("high"),
                                          F.count_if(~F.col("used")).alias("unused"))
               .where("low <> high and unused > 0").select("bucket"))
    return left.join(buckets, "bucket")
