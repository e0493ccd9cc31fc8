"""New contacts for the members of a network, by the number of contacts they share.

Two members who share a contact are found through it.  A contact of ``n`` links has
``n**2`` such pairs, which a popular member can't afford.  So pairs are built
around other members only.  Around popular ones, members are told apart just by which
popular contacts they have: all members with the same ones are equally good
suggestions, and only the first few of them can ever be chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.runtime import cut_lineage

#: Members with more contacts than this are popular: no pairs are built around them.
POPULAR = 1000


def contacts(links: DataFrame) -> DataFrame:
    """``member_id, other_id``: every link in both directions, once; nulls and links to oneself add nothing."""
    a, b = links.columns
    ends = F.explode(F.array(F.struct(F.col(a).alias("member_id"), F.col(b).alias("other_id")), F.struct(F.col(b).alias("member_id"), F.col(a).alias("other_id"))))
    return links.where(F.col(a) != F.col(b)).select(ends.alias("x")).select("x.*").distinct()


def _best(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """The ``n`` rows of highest ``n_common`` for each value of ``by``, ties to the smaller ``suggested_id``."""
    order = Window.partitionBy(*by).orderBy(F.desc("n_common"), "suggested_id")
    return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)


def _through_popular(tags: DataFrame, known: DataFrame, top: int) -> DataFrame:
    """``member_id, suggested_id, n_common`` of the best ``top`` for each member among those who share popular contacts only.

    ``tags`` has the sorted popular contacts of each member, ``known`` the pairs that
    are linked or were found otherwise.  Members take the first suggestions for their
    tags that are not known to them.  Where too few are left, a longer list is tried.
    """
    groups = tags.select("tags").distinct()
    tagged = cut_lineage(groups.select("tags", F.explode("tags").alias("tag")))
    met = tagged.join(tagged.withColumnRenamed("tags", "others"), "tag").groupBy("tags", "others").agg(F.count("*").alias("n_common"))
    met, waiting, length, out = cut_lineage(met), tags, 4 * top, []
    while not waiting.isEmpty():
        first = Window.partitionBy("tags").orderBy("member_id")
        heads = tags.withColumn("place", F.row_number().over(first)).where(F.col("place") <= length)
        heads = heads.select(F.col("tags").alias("others"), F.col("member_id").alias("suggested_id"))
        lists = cut_lineage(_best(met.join(heads, "others").select("tags", "suggested_id", "n_common"), ["tags"], length))
        offered = waiting.join(lists.select("tags", "suggested_id", "n_common"), "tags").where("member_id != suggested_id")
        offered = offered.join(known, ["member_id", "suggested_id"], "left_anti").select("member_id", "suggested_id", "n_common")
        chosen = cut_lineage(_best(offered, ["member_id"], top))
        # a member is done with enough suggestions, or when the list had no more to give
        enough = chosen.where(F.col("rank") == top).select("member_id")
        whole = lists.groupBy("tags").agg(F.count("*").alias("n")).where(F.col("n") < length).select("tags")
        waiting = cut_lineage(waiting.join(enough, "member_id", "left_anti").join(whole, "tags", "left_anti"))
        out.append(chosen.drop("rank").join(waiting.select("member_id"), "member_id", "left_anti"))
        length *= 8
    found = tags.select("member_id", F.lit(0).cast("long").alias("suggested_id"), F.lit(0).cast("long").alias("n_common")).limit(0)
    for part in out:
        found = found.union(part)
    return found


def suggestions(links: DataFrame, top: int = 5, popular: int = POPULAR) -> DataFrame:
    """``member_id, rank, suggested_id, n_common``: the ``top`` members that share most contacts with each member and are not linked to it.

    Ties go to the smaller id.  ``links`` has two id columns.
    """
    known = cut_lineage(contacts(links))
    crowd = cut_lineage(known.groupBy("member_id").agg(F.count("*").alias("n")).where(F.col("n") > popular).select("member_id"))
    around = known.join(crowd, "member_id", "left_anti")
    pairs = around.select("member_id", F.col("other_id").alias("a")).join(around.select("member_id", F.col("other_id").alias("b")), "member_id")
    shared = pairs.where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))
    tags = known.join(crowd.withColumnRenamed("member_id", "other_id"), "other_id", "left_semi")
    tags = cut_lineage(tags.groupBy("member_id").agg(F.sort_array(F.collect_list("other_id")).alias("tags")))
    for end in "ab":
        shared = shared.join(tags.select(F.col("member_id").alias(end), F.col("tags").alias(f"tags_{end}")), end, "left")
    common = F.col("n") + F.coalesce(F.size(F.array_intersect("tags_a", "tags_b")), F.lit(0))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("member_id"), F.col(y).alias("suggested_id")) for x, y in ("ab", "ba")]))
    shared = cut_lineage(shared.select(both.alias("x"), common.alias("n_common")).select("x.*", "n_common"))
    linked = known.withColumnRenamed("other_id", "suggested_id")
    found = shared.join(linked, ["member_id", "suggested_id"], "left_anti")
    if not tags.isEmpty():
        found = found.union(_through_popular(tags, linked.union(shared.select("member_id", "suggested_id")), top))
    return _best(found, ["member_id"], top).select("member_id", "rank", "suggested_id", "n_common")
