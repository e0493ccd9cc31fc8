"""Co-actor graph jobs over actor-movie credits.

Two different actors are one hop apart when some movie credits both.  Actor
and movie ids are separate id spaces even where the numbers coincide.  Searches
walk the bipartite credit table (actor to movie to actor) instead of building
all co-actor pairs first, which would cost the square of every cast size.

Searches are level-synchronous and batched: every row of a frontier carries a
search ``key`` (a source actor, or a request and side), so all requests advance
together in the same joins.  The Spark driver only counts levels; frontiers stay
distributed and every level is checkpointed to the shared checkpoint folder,
which cuts lineage and lets a lost executor's work be recovered.

Because the graph is undirected, a level never needs the whole visited set:
movies adjacent to level ``d`` are either new or were found from level
``d - 1``, and actors of new movies are at distance ``d`` or ``d + 1``.  So each
level is anti-joined with the previous level only, which keeps per-level work
proportional to the frontier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.components import connected
from meridian.operators.running import with_running_totals
from meridian.runtime import cut_lineage


def credits(edges: DataFrame) -> DataFrame:
    """Distinct ``(actor_id, movie_id)`` credits with both ids present."""
    return (
        edges.where(F.col("actor_id").isNotNull() & F.col("movie_id").isNotNull())
        .select(F.col("actor_id").cast("bigint"), F.col("movie_id").cast("bigint"))
        .distinct()
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Sorted movies of each actor and actors of each movie; a repeated credit appears twice."""
    e = edges.where(F.col("actor_id").isNotNull() & F.col("movie_id").isNotNull())
    actors = e.groupBy(F.col("actor_id").alias("id")).agg(F.sort_array(F.collect_list("movie_id")).alias("neighbors"))
    movies = e.groupBy(F.col("movie_id").alias("id")).agg(F.sort_array(F.collect_list("actor_id")).alias("neighbors"))
    return actors.select(F.lit("actor").alias("side"), "id", "neighbors").unionByName(
        movies.select(F.lit("movie").alias("side"), "id", "neighbors")
    )


def _casts(edges: DataFrame) -> DataFrame:
    """Distinct credits, and whether their actor has other movies (``more``)."""
    c = credits(edges)
    return c.join(c.groupBy("actor_id").agg((F.count(F.lit(1)) > 1).alias("more")), "actor_id").select("movie_id", "actor_id", "more")


def _cast_pairs(casts: DataFrame) -> DataFrame:
    """``u, v, both`` with ``u < v`` for any two actors of a movie; ``both``: each has other movies, so the pair may come again."""
    left = casts.select("movie_id", F.col("actor_id").alias("u"), F.col("more").alias("u_more"))
    right = casts.select("movie_id", F.col("actor_id").alias("v"), F.col("more").alias("v_more"))
    return left.join(right, "movie_id").where("u < v").select("u", "v", (F.col("u_more") & F.col("v_more")).alias("both"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    return pairs.select(ends.alias("edge")).select("edge.u", "edge.v")


def co_actors(edges: DataFrame) -> DataFrame:
    """Every ordered pair ``(u, v)`` of different actors sharing at least one movie, once.

    An actor with a single movie meets each co-actor once, so only pairs of actors
    with several movies are searched for repeats, and those in one direction.
    """
    casts = _casts(edges)
    repeated = _cast_pairs(casts.where("more")).select("u", "v").distinct()
    return _both_ways(_cast_pairs(casts).where("not both").select("u", "v").union(repeated))


def co_actor_counts(edges: DataFrame) -> DataFrame:
    """Distinct co-actors per actor with at least one complete credit; 0 for actors only alone.

    Co-actors with a single movie are counted by cast, since they can't be met twice;
    pairs are built only between actors with several movies.
    """
    casts = _casts(edges)
    sizes = casts.groupBy("movie_id").agg(F.count(F.lit(1)).alias("size"), F.count_if(~F.col("more")).alias("single"))
    met = casts.join(sizes, "movie_id").select("actor_id", F.when(F.col("more"), F.col("single")).otherwise(F.col("size") - 1).alias("n"))
    repeated = _both_ways(_cast_pairs(casts.where("more")).select("u", "v").distinct())
    parts = met.union(repeated.groupBy("u").agg(F.count(F.lit(1)).alias("n")))
    return parts.groupBy("actor_id").agg(F.sum("n").cast("bigint").alias("n_co_actors"))


def approx_co_actor_counts(edges: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct co-actors per actor from HyperLogLog sketches, without building pairs.

    Each movie gets a sketch of its cast; each actor unions the sketches of its
    movies and the estimate, which counts the actor itself, is reduced by one.
    Small sets are held exactly by the sketch, so an actor seen only alone gets 0.
    """
    c = credits(edges)
    casts = c.groupBy("movie_id").agg(F.hll_sketch_agg("actor_id", lg_config_k).alias("cast_sketch"))
    merged = c.join(casts, "movie_id").groupBy("actor_id").agg(F.hll_union_agg("cast_sketch", True).alias("s"))
    return merged.select(
        "actor_id", F.greatest(F.hll_sketch_estimate("s") - F.lit(1), F.lit(0)).cast("double").alias("n_co_actors_est")
    )


def undirected_edges(edges_uv: DataFrame) -> DataFrame:
    """Each undirected edge ``(u, v)`` stored in both directions, once each, without self-loops."""
    e = edges_uv.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    # repeats are dropped in one direction, before the edges are doubled
    return _both_ways(e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())


# A frontier of at most this size goes to every task instead of being shuffled.
# Each is checkpointed and counted before it is joined, and its rows hold up to
# four numbers, so the size is measured, not estimated.
BROADCAST_BYTES = 16 << 20
ROW_BYTES = 4 * 8


def maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    """``df``, sent to every task when joined if it has at most so many ``rows`` that this is cheap."""
    return F.broadcast(df) if rows is not None and rows * ROW_BYTES <= BROADCAST_BYTES else df


class CreditGraph:
    """Distinct credits, split evenly over partitions and checkpointed once.

    Each level joins its frontier to the credits.  A frontier whose measured size
    is small is broadcast, so the credit scan runs in balanced tasks even when one
    actor or movie holds a large share of all credits; a larger frontier takes a
    shuffle join, where adaptive execution splits a hot key over several tasks.
    Hash-partitioning the credits by id would instead put a prolific actor's
    credits into a single task.
    """

    def __init__(self, edges: DataFrame, partitions: int | None = None):
        spark = edges.sparkSession
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.credits = cut_lineage(credits(edges).repartition(n))
        self.by_actor = self.credits
        self.by_movie = self.credits

    def actors(self) -> DataFrame:
        return self.by_actor.select("actor_id").distinct()

    def movies_of(
        self, frontier: DataFrame, prev_movies: DataFrame | None, frontier_rows: int | None = None, prev_rows: int | None = None
    ) -> DataFrame:
        """New ``(key, movie_id, via)`` for a frontier ``(key, actor_id)``; ``via`` is the smallest frontier actor."""
        m = (
            self.by_actor.join(maybe_broadcast(frontier.select("key", "actor_id"), frontier_rows), "actor_id")
            .groupBy("key", "movie_id")
            .agg(F.min("actor_id").alias("via"))
        )
        if prev_movies is not None:
            m = m.join(maybe_broadcast(prev_movies.select("key", "movie_id"), prev_rows), ["key", "movie_id"], "left_anti")
        return m

    def actors_of(
        self, movies: DataFrame, frontier: DataFrame, movie_rows: int | None = None, frontier_rows: int | None = None
    ) -> DataFrame:
        """Next level ``(key, actor_id, parent)``: actors of the new movies not on the frontier."""
        a = (
            self.by_movie.join(maybe_broadcast(movies, movie_rows), "movie_id")
            .groupBy("key", "actor_id")
            .agg(F.min("via").alias("parent"))
        )
        return a.join(maybe_broadcast(frontier.select("key", "actor_id"), frontier_rows), ["key", "actor_id"], "left_anti")


@dataclass
class SearchResult:
    """Levels of a search: ``(key, actor_id, parent, distance)`` and, with targets, the answers."""

    levels: list[DataFrame]
    found: list[DataFrame] = field(default_factory=list)

    def reached(self) -> DataFrame:
        out = self.levels[0]
        for lvl in self.levels[1:]:
            out = out.unionByName(lvl)
        return out

    def answers(self, spark) -> DataFrame:
        out = spark.createDataFrame([], "key bigint, target bigint, distance bigint")
        for f in self.found:
            out = out.unionByName(f)
        return out


def search(
    graph: CreditGraph,
    sources: DataFrame,
    targets: DataFrame | None = None,
    max_levels: int | None = None,
) -> SearchResult:
    """Breadth-first search from ``sources`` ``(key, actor_id)``, one search per key.

    With ``targets`` ``(key, target)``, a key stops expanding once all its targets
    are reached, and ``found`` lists ``(key, target, distance)``.  Without
    ``max_levels`` the search runs until no key has a frontier: there is no hidden
    depth cap.
    """
    spark = sources.sparkSession
    level0 = cut_lineage(
        sources.select(
            F.col("key"), F.col("actor_id").cast("bigint"), F.lit(-1).cast("bigint").alias("parent"), F.lit(0).cast("bigint").alias("distance")
        ).distinct()
    )
    result = SearchResult(levels=[level0])
    frontier, prev_movies = level0, None
    frontier_rows, prev_rows = level0.count(), None
    pending = None
    if targets is not None:
        pending = cut_lineage(targets.select("key", F.col("target").cast("bigint")).distinct())
    depth = 0
    while True:
        if pending is not None:
            hit = frontier.join(pending, (frontier["key"] == pending["key"]) & (frontier["actor_id"] == pending["target"]), "inner")
            found = hit.select(pending["key"], pending["target"], F.lit(depth).cast("bigint").alias("distance"))
            # what is still sought only changes at a level that holds a target, and at first for keys without one
            if depth == 0 or not found.isEmpty():
                result.found.append(found)
                pending = cut_lineage(pending.join(found.select("key", "target"), ["key", "target"], "left_anti"))
                if pending.isEmpty():
                    break
                frontier = frontier.join(pending.select("key").distinct(), "key", "left_semi")
        if max_levels is not None and depth >= max_levels:
            break
        movies = cut_lineage(graph.movies_of(frontier, prev_movies, frontier_rows, prev_rows))
        movie_rows = movies.count()
        nxt = graph.actors_of(movies, frontier, movie_rows, frontier_rows)
        nxt = cut_lineage(nxt.select("key", "actor_id", "parent", F.lit(depth + 1).cast("bigint").alias("distance")))
        next_rows = nxt.count()
        if next_rows == 0:
            break
        depth += 1
        result.levels.append(nxt)
        frontier, prev_movies = nxt, movies
        frontier_rows, prev_rows = next_rows, movie_rows
    return result


def _numbered(rows: DataFrame) -> DataFrame:
    """Distinct ``rows``, each with a number of its own: its ``bit``, from 0 to 63, in its ``part``."""
    counted = rows.distinct().select("*", F.lit(0).alias("_all"), F.lit(1).alias("_one"))
    place = F.col("rank") - 1
    ranked = with_running_totals(counted, "_all", [F.col(c) for c in rows.columns], "_one")
    return cut_lineage(ranked.select(*rows.columns, F.floor(place / 64).alias("part"), (place % 64).cast("int").alias("bit")))


def _new_bits(rows: DataFrame, place: str, before: DataFrame | None, parents: bool) -> DataFrame:
    """The searches that ``rows`` bring to each ``place`` and that ``before`` lacks.

    With ``parents`` a place has a row for each actor ``via`` that is the smallest to
    bring some search there, with the bits of those searches.
    """
    if parents:
        smaller = Window.partitionBy("part", place).orderBy("via").rowsBetween(Window.unboundedPreceding, -1)
        firsts = rows.groupBy("part", place, "mask").agg(F.min("via").alias("via"))
        found = firsts.withColumn("old", F.bit_or("mask").over(smaller)).selectExpr("part", place, "mask & ~coalesce(old, 0L) as mask", "via")
    else:
        found = rows.groupBy("part", place).agg(F.bit_or("mask").alias("mask"))
    if before is not None:
        known = before.groupBy("part", place).agg(F.bit_or("mask").alias("old"))
        rest = ["via"] if parents else []
        found = found.join(known, ["part", place], "left").selectExpr("part", place, "mask & ~coalesce(old, 0L) as mask", *rest)
    return found.where("mask != 0")


def search_together(graph: CreditGraph, starts: DataFrame, max_levels: int | None = None, parents: bool = False) -> DataFrame:
    """Breadth-first searches that share their rows: ``part, actor_id, mask, distance``, and ``via`` with ``parents``.

    ``starts`` has ``part, bit, actor_id``.  A row stands for up to 64 searches of a part
    that reach an actor at the same distance, the set bits of ``mask``, so a level costs
    about as much as that of a single search.  ``via`` is the smallest actor one hop closer.
    """
    via = [F.lit(-1).cast("bigint").alias("via")] if parents else []
    first = starts.groupBy("part", F.col("actor_id").cast("bigint").alias("actor_id")).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    level, movies = cut_lineage(first.select("*", *via)), None
    reached = level.withColumn("distance", F.lit(0).cast("bigint"))
    n_rows, depth = level.count(), 0
    while n_rows and (max_levels is None or depth < max_levels):
        depth += 1
        frontier = level.groupBy("part", "actor_id").agg(F.bit_or("mask").alias("mask")) if parents else level
        met = graph.by_actor.join(maybe_broadcast(frontier, n_rows), "actor_id").select("part", "movie_id", "mask", F.col("actor_id").alias("via"))
        movies = cut_lineage(_new_bits(met, "movie_id", movies, parents))
        casts = graph.by_movie.join(maybe_broadcast(movies, movies.count()), "movie_id")
        level = cut_lineage(_new_bits(casts, "actor_id", frontier, parents))
        n_rows = level.count()
        reached = reached.unionByName(level.withColumn("distance", F.lit(depth).cast("bigint")))
    return reached


def _each_search(found: DataFrame, searches: DataFrame) -> DataFrame:
    """A row of ``found`` for each search in its mask, with the columns of ``searches``."""
    return found.join(maybe_broadcast(searches, searches.count()), "part").where("getbit(mask, bit) = 1").drop("part", "mask", "bit")


def _from_sources(graph: CreditGraph, sources: DataFrame, parents: bool = False) -> tuple[DataFrame, DataFrame]:
    """What is reached from each distinct ``src``, and the searches by ``src``."""
    searches = _numbered(sources.select("src"))
    return search_together(graph, searches.withColumnRenamed("src", "actor_id"), parents=parents), searches


def bfs_levels(graph: CreditGraph, sources: DataFrame) -> DataFrame:
    """``(src, actor_id, distance)`` for every actor each source reaches; the source has 0."""
    return _each_search(*_from_sources(graph, sources)).select("src", "actor_id", "distance")


def bfs_tree(graph: CreditGraph, sources: DataFrame) -> DataFrame:
    """``(src, node, parent, distance)``: the parent is the smallest co-actor one hop closer; -1 at the root."""
    found = _each_search(*_from_sources(graph, sources, parents=True))
    return found.select("src", F.col("actor_id").alias("node"), F.col("via").alias("parent"), "distance")


def reachable_counts(graph: CreditGraph, sources: DataFrame) -> DataFrame:
    """Number of actors at each hop distance from each source."""
    found, searches = _from_sources(graph, sources)
    alike = found.groupBy("part", "mask", "distance").agg(F.count(F.lit(1)).alias("n"))
    return _each_search(alike, searches).groupBy("src", "distance").agg(F.sum("n").alias("n_actors"))


def _pair_search(graph: CreditGraph, requests: DataFrame) -> SearchResult:
    """One search per distinct source, stopping when all of its targets are found."""
    known = graph.actors()
    asked = requests.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    asked = asked.join(known.select(F.col("actor_id").alias("src")), "src", "left_semi")
    asked = asked.join(known.select(F.col("actor_id").alias("dst")), "dst", "left_semi")
    sources = asked.select(F.col("src").alias("key"), F.col("src").alias("actor_id")).distinct()
    targets = asked.select(F.col("src").alias("key"), F.col("dst").alias("target"))
    return search(graph, sources, targets)


def distances(graph: CreditGraph, requests: DataFrame) -> DataFrame:
    """``(query_id, src, dst, distance)`` per request: 0 for equal ids, -1 when unreachable."""
    res = _pair_search(graph, requests)
    found = res.answers(requests.sparkSession).select(
        F.col("key").alias("f_src"), F.col("target").alias("f_dst"), F.col("distance").alias("d")
    )
    joined = requests.join(found, (F.col("src") == F.col("f_src")) & (F.col("dst") == F.col("f_dst")), "left")
    return joined.select(
        "query_id",
        "src",
        "dst",
        F.when(F.col("src") == F.col("dst"), F.lit(0)).otherwise(F.coalesce(F.col("d"), F.lit(-1))).cast("bigint").alias("distance"),
    )


def bidirectional_distances(graph: CreditGraph, requests: DataFrame) -> DataFrame:
    """Distances found by searching from both ends by whole levels until the searches meet.

    After both sides have grown by ``r`` levels, a pair meets exactly when its
    distance is at most ``2r``, and the smallest ``d_src + d_dst`` over all meeting
    actors is then the distance.  A side whose frontier empties first proves the
    pair unreachable.
    """
    spark = requests.sparkSession
    known = graph.actors()
    asked = requests.where(F.col("src") != F.col("dst")).select("query_id", "src", "dst")
    asked = asked.join(known.select(F.col("actor_id").alias("src")), "src", "left_semi")
    asked = asked.join(known.select(F.col("actor_id").alias("dst")), "dst", "left_semi")
    side = lambda end, i: asked.select(F.struct("query_id", F.lit(i).alias("side")).alias("key"), F.col(end).alias("actor_id"))
    frontier = cut_lineage(side("src", 0).unionByName(side("dst", 1)))
    prev_movies = None
    frontier_rows, prev_rows = frontier.count(), None
    open_q = cut_lineage(asked.select("query_id"))
    answers = []
    depth = 0
    while not open_q.isEmpty():
        movies = cut_lineage(graph.movies_of(frontier, prev_movies, frontier_rows, prev_rows))
        movie_rows = movies.count()
        nxt = cut_lineage(graph.actors_of(movies, frontier, movie_rows, frontier_rows).select("key", "actor_id"))
        depth += 1
        # a first meeting is between a new level and the other side's new level or the one before it
        new = nxt.select("key.query_id", "key.side", "actor_id", F.lit(depth).alias("d"))
        last = frontier.select("key.query_id", "key.side", "actor_id", F.lit(depth - 1).alias("d"))
        other = new.unionByName(last).select("query_id", "actor_id", F.col("side").alias("other"), F.col("d").alias("other_d"))
        meets = new.join(other, ["query_id", "actor_id"]).where("side != other")
        meets = cut_lineage(meets.groupBy("query_id").agg(F.min(F.col("d") + F.col("other_d")).cast("bigint").alias("distance")))
        answers.append(meets)
        # a request stays open while it is unanswered and both of its sides still have a frontier
        alive = new.groupBy("query_id").agg((F.min("side") != F.max("side")).alias("both")).where("both").select("query_id")
        open_q = cut_lineage(alive.join(meets, "query_id", "left_anti"))
        frontier = nxt.join(open_q, nxt["key.query_id"] == open_q["query_id"], "left_semi")
        # the frontier is part of the level just counted, so that count bounds it
        frontier_rows, prev_movies, prev_rows = nxt.count(), movies, movie_rows
    found = spark.createDataFrame([], "query_id bigint, distance bigint")
    for a in answers:
        found = found.unionByName(a)
    found = found.withColumnRenamed("query_id", "f_qid").withColumnRenamed("distance", "d")
    joined = requests.join(found, F.col("query_id") == F.col("f_qid"), "left")
    return joined.select(
        "query_id",
        "src",
        "dst",
        F.when(F.col("src") == F.col("dst"), F.lit(0)).otherwise(F.coalesce(F.col("d"), F.lit(-1))).cast("bigint").alias("distance"),
    )


# The walk back along parents touches one row per request per step, so its
# lineage is cut every few steps rather than at each one.
WALK_STEPS_PER_CUT = 4


def shortest_paths(graph: CreditGraph, requests: DataFrame) -> DataFrame:
    """``(query_id, path, distance)``: actor ids from src to dst, each predecessor the smallest one hop closer.

    The search tree is walked back from each target one level per round, so the
    number of rounds is the largest distance asked for.
    """
    spark = requests.sparkSession
    res = _pair_search(graph, requests)
    found = res.answers(spark).select(F.col("key").alias("f_src"), F.col("target").alias("f_dst"), F.col("distance").alias("d"))
    start = requests.join(found, (F.col("src") == F.col("f_src")) & (F.col("dst") == F.col("f_dst")), "inner").select(
        "query_id", "src", F.col("dst").alias("cur"), F.array(F.col("dst")).alias("path"), "d"
    )
    start = cut_lineage(start)
    max_d = start.agg(F.max("d")).collect()[0][0] or 0
    walk = start.where("d = 0")
    arrived = start.limit(0)
    for depth in range(int(max_d), 0, -1):
        # targets at this depth join those on their way back from further out
        level = res.levels[depth].select(F.col("key").alias("src"), F.col("actor_id").alias("cur"), "parent")
        moved = arrived.unionByName(start.where(F.col("d") == depth)).join(level, ["src", "cur"])
        arrived = moved.select("query_id", "src", F.col("parent").alias("cur"), F.array_prepend("path", F.col("parent")).alias("path"), "d")
        if depth % WALK_STEPS_PER_CUT == 0:
            arrived = cut_lineage(arrived)
    walk = walk.unionByName(arrived)
    paths = walk.select(F.col("query_id").alias("p_qid"), "path")
    out = requests.join(paths, F.col("query_id") == F.col("p_qid"), "left")
    return out.select(
        "query_id",
        "src",
        "dst",
        F.when(F.col("src") == F.col("dst"), F.array(F.col("src"))).otherwise(F.col("path")).alias("path"),
    )


def credit_paths(graph: CreditGraph, requests: DataFrame) -> DataFrame:
    """``(query_id, path)``: alternating actor and movie ids, each movie the smallest crediting both neighbours."""
    paths = shortest_paths(graph, requests)
    steps = paths.where(F.size("path") > 1).select(
        "query_id", F.posexplode(F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("u"), F.slice("path", 2, F.size("path")).alias("v"))).alias("i", "uv")
    ).select("query_id", "i", F.col("uv.u").alias("u"), F.col("uv.v").alias("v"))
    cu = graph.by_actor.select(F.col("actor_id").alias("u"), F.col("movie_id"))
    cv = graph.by_actor.select(F.col("actor_id").alias("v"), F.col("movie_id"))
    links = steps.join(cu, "u").join(cv, ["v", "movie_id"]).groupBy("query_id", "i").agg(F.min("movie_id").alias("movie_id"))
    pieces = links.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("i", "movie_id"))).alias("movies"))
    joined = paths.join(pieces.withColumnRenamed("query_id", "m_qid"), F.col("query_id") == F.col("m_qid"), "left")
    interleaved = F.when(
        F.col("path").isNull(), F.lit(None)
    ).otherwise(
        F.concat(
            F.flatten(
                F.transform(
                    F.coalesce(F.col("movies"), F.array().cast("array<struct<i:int,movie_id:bigint>>")),
                    lambda m: F.array(F.element_at(F.col("path"), m["i"] + 1), m["movie_id"]),
                )
            ),
            F.array(F.element_at(F.col("path"), -1)),
        )
    )
    return joined.select("query_id", interleaved.alias("path"))


def meeting_vertices(graph: CreditGraph, requests: DataFrame, radius: int = 3) -> DataFrame:
    """``(query_id, meet)``: smallest actor within ``radius`` hops of both ends, or -1."""
    asked = _numbered(requests.select("src", "dst"))
    # both ends of a request have the same bit, in two sets of searches
    sides = [asked.select((F.col("part") * 2 + i).alias("part"), "bit", F.col(end).alias("actor_id")) for i, end in enumerate(["src", "dst"])]
    balls = search_together(graph, sides[0].unionByName(sides[1]), max_levels=radius)
    near = lambda i: F.bit_or(F.when(F.col("part") % 2 == i, F.col("mask")).otherwise(F.lit(0)))
    both = balls.groupBy(F.floor(F.col("part") / 2).alias("half"), "actor_id").agg(near(0).bitwiseAND(near(1)).alias("mask")).where("mask != 0")
    firsts = both.groupBy(F.col("half").alias("part"), "mask").agg(F.min("actor_id").alias("m"))
    meet = _each_search(firsts, asked).groupBy("src", "dst").agg(F.min("m").alias("m"))
    return requests.join(meet, ["src", "dst"], "left").select("query_id", F.coalesce("m", F.lit(-1)).cast("bigint").alias("meet"))


def components(edges: DataFrame) -> DataFrame:
    """``(actor_id, component)``: the smallest actor id connected to each actor through shared movies.

    The actors of a movie are linked to its smallest one, which keeps one link per
    credit.  Actors whose credits all lack a movie are their own component.
    """
    actors = edges.where(F.col("actor_id").isNotNull()).select(F.col("actor_id").cast("bigint")).distinct()
    c = credits(edges)
    links = c.join(c.groupBy("movie_id").agg(F.min("actor_id").alias("first")), "movie_id").select("actor_id", "first")
    found = connected(links)
    joined = actors.join(found, actors["actor_id"] == found["node"], "left")
    return joined.select("actor_id", F.coalesce("component", "actor_id").alias("component"))
