import pytest

from meridian.operators import graph as g
from meridian.plans import graph_queries as gq
from tests.helpers import assert_same_rows, duckdb_rows, frame_rows

TABLES = ["cast_credits", "distance_requests"]

CASES = [
    (gq.adjacency_lists_query, gq.ADJACENCY_LISTS_SQL),
    (gq.co_actors_query, gq.CO_ACTORS_SQL),
    (gq.co_actor_counts_query, gq.CO_ACTOR_COUNTS_SQL),
    (gq.undirected_edges_query, gq.UNDIRECTED_EDGES_SQL),
    (gq.bfs_levels_query, gq.BFS_LEVELS_SQL),
    (gq.reachable_counts_query, gq.REACHABLE_COUNTS_SQL),
    (gq.bfs_tree_query, gq.BFS_TREE_SQL),
    (gq.actor_distance_query, gq.ACTOR_DISTANCE_SQL),
    (gq.actor_distance_batch_query, gq.ACTOR_DISTANCE_BATCH_SQL),
    (gq.meeting_vertex_query, gq.MEETING_VERTEX_SQL),
    (gq.distance_histogram_query, gq.DISTANCE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_searches_from_one_end_and_from_both_agree(spark, data_root, scale):
    read = lambda name: spark.read.parquet(f"{data_root}/{scale}/{name}.parquet")
    graph, requests = g.CreditGraph(read("cast_credits")), read("distance_requests").select("query_id", "src", "dst")
    assert_same_rows(frame_rows(g.distances(graph, requests)), frame_rows(g.bidirectional_distances(graph, requests)))


# Their SQL statements walk paths row by row, so they run on the two smaller datasets.
PATH_CASES = [
    (gq.shortest_path_query, gq.SHORTEST_PATH_SQL),
    (gq.credit_path_query, gq.CREDIT_PATH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    base = f"{data_root}/{scale}"
    assert_same_rows(frame_rows(query(spark, base)), duckdb_rows(sql, base, TABLES))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PATH_CASES, ids=[c[0].__name__ for c in PATH_CASES])
def test_paths_match_sql(spark, data_root, scale, query, sql):
    base = f"{data_root}/{scale}"
    assert_same_rows(frame_rows(query(spark, base)), duckdb_rows(sql, base, TABLES))


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = {}
    for a, m in pairs:
        if a is None:
            continue
        parent.setdefault(a, a)
        if m is not None:
            by_movie.setdefault(m, []).append(a)
    for cast in by_movie.values():
        for other in cast[1:]:
            ra, rb = find(cast[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    return [(a, min(members)) for members in groups.values() for a in members]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    credits = duckdb_rows("SELECT actor_id, movie_id FROM cast_credits", base, ["cast_credits"])
    assert_same_rows(frame_rows(gq.actor_components_query(spark, base)), _union_find_components(credits))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_co_actor_estimate_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = {r["actor_id"]: r["n_co_actors"] for r in gq.co_actor_counts_query(spark, base).collect()}
    est = {r["actor_id"]: r["n_co_actors_est"] for r in gq.approx_co_actor_counts_query(spark, base).collect()}
    assert exact.keys() == est.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, (k, v, est[k])


def _toy(spark):
    # The five-edge graph (actor, movie): (1,2), (2,2), (3,1), (4,3), (2,3).
    return spark.createDataFrame([(1, 2), (2, 2), (3, 1), (4, 3), (2, 3)], "actor_id bigint, movie_id bigint")


def test_toy_graph_distances(spark):
    graph = g.CreditGraph(_toy(spark))
    asks = [(2, 2), (8, 8), (1, 2), (1, 4), (3, 1), (2, 1), (1, 8)]
    requests = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(asks)], "query_id bigint, src bigint, dst bigint")
    got = {r["query_id"]: r["distance"] for r in g.distances(graph, requests).collect()}
    assert [got[i] for i in range(len(asks))] == [0, 0, 1, 2, -1, 1, -1]
    both = {r["query_id"]: r["distance"] for r in g.bidirectional_distances(graph, requests).collect()}
    assert both == got


def test_whole_levels_find_the_shorter_meeting(spark):
    # Undirected edges 0-1, 0-2, 5-3, 5-4, 1-6, 3-6, 2-4, each as a two-actor movie.
    edges = [(0, 1), (0, 2), (5, 3), (5, 4), (1, 6), (3, 6), (2, 4)]
    credits = spark.createDataFrame(
        [(u, 100 + i) for i, (u, v) in enumerate(edges)] + [(v, 100 + i) for i, (u, v) in enumerate(edges)],
        "actor_id bigint, movie_id bigint",
    )
    graph = g.CreditGraph(credits)
    requests = spark.createDataFrame([(0, 0, 5)], "query_id bigint, src bigint, dst bigint")
    assert g.bidirectional_distances(graph, requests).collect()[0]["distance"] == 3
    path = g.shortest_paths(graph, requests).collect()[0]["path"]
    assert path == [0, 2, 4, 5]


def test_only_pairs_that_may_repeat_are_searched_for_repeats(spark):
    credits = [(1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (4, 11), (4, 11), (5, 12), (6, None), (1, 13)]
    edges = spark.createDataFrame(credits, "actor_id long, movie_id long")
    pairs = g._cast_pairs(g._casts(edges)).collect()
    assert sorted(map(tuple, pairs)) == [(1, 2, True), (1, 2, True), (1, 3, False), (1, 4, False), (2, 3, False), (2, 4, False)]
    links = {(1, 2), (1, 3), (1, 4), (2, 3), (2, 4)}
    assert sorted(map(tuple, g.co_actors(edges).collect())) == sorted(links | {(v, u) for u, v in links})
    assert sorted(map(tuple, g.co_actor_counts(edges).collect())) == [(1, 3), (2, 3), (3, 2), (4, 2), (5, 0)]


def test_repeated_and_reversed_edges_are_dropped_before_they_are_doubled(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (5, 4)], "u long, v long")
    both = g.undirected_edges(edges)
    assert sorted(map(tuple, both.collect())) == [(1, 2), (2, 1), (4, 5), (5, 4)]
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


@pytest.mark.parametrize("question", [g.bfs_levels, g.bfs_tree, g.reachable_counts, g.meeting_vertices])
def test_searches_from_many_actors_share_their_rows(spark, monkeypatch, question):
    stored, cut = [], g.cut_lineage
    monkeypatch.setattr(g, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    # every source has one co-actor, 1000, through whom it meets all others
    credits = [(a, m) for m in range(50) for a in (m, 1000)] + [(a, 50) for a in (*range(100, 250), 1000)]
    graph = g.CreditGraph(spark.createDataFrame(credits, "actor_id long, movie_id long"))
    requests = spark.createDataFrame([(i, i, 100 + i) for i in range(50)], "query_id long, src long, dst long")
    assert question(graph, requests).count() >= 50
    assert max(df.count() for df in stored) <= 2 * graph.credits.count()
