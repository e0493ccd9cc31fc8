"""Co-actor graph jobs over the ``cast_credits`` and ``distance_requests`` tables of a dataset folder.

Each job takes ``(spark, base_dir)``.  Paths are returned as ids joined by single
spaces.  The ``*_SQL`` constants state the same results in plain SQL; searches
use a recursive query keyed by ``(src, node)`` that keeps each actor's first
level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import graph as g
from meridian.operators.closeness import closeness
from meridian.operators.cores import core_numbers
from meridian.operators.suggestions import suggestions
from meridian.sources.tables import read_table

SINGLE_REQUEST_ID = 4


def _credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cast_credits", ["actor_id", "movie_id"])


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "distance_requests", ["query_id", "src", "dst"])


def _graph(spark: SparkSession, base_dir: str) -> g.CreditGraph:
    return g.CreditGraph(_credits(spark, base_dir))


def _joined(path):
    return F.array_join(path.cast("array<string>"), " ")


def adjacency_lists_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.adjacency_lists(_credits(spark, base_dir))


def co_actors_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.co_actors(_credits(spark, base_dir))


def co_actor_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.co_actor_counts(_credits(spark, base_dir))


def approx_co_actor_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.approx_co_actor_counts(_credits(spark, base_dir))


def undirected_edges_query(spark: SparkSession, base_dir: str) -> DataFrame:
    one_way = g.co_actors(_credits(spark, base_dir)).where(F.col("u") < F.col("v"))
    return g.undirected_edges(one_way)


def bfs_levels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.bfs_levels(_graph(spark, base_dir), _requests(spark, base_dir).select("src"))


def reachable_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.reachable_counts(_graph(spark, base_dir), _requests(spark, base_dir).select("src"))


def bfs_tree_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.bfs_tree(_graph(spark, base_dir), _requests(spark, base_dir).select("src"))


def actor_distance_query(spark: SparkSession, base_dir: str, query_id: int = SINGLE_REQUEST_ID) -> DataFrame:
    one = _requests(spark, base_dir).where(F.col("query_id") == F.lit(query_id))
    return g.bidirectional_distances(_graph(spark, base_dir), one).select("src", "dst", "distance")


def actor_distance_batch_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances per request, searched from both ends: far fewer actors are visited than from one end alone."""
    return g.bidirectional_distances(_graph(spark, base_dir), _requests(spark, base_dir))


def bidirectional_distance_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.bidirectional_distances(_graph(spark, base_dir), _requests(spark, base_dir))


def distance_histogram_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of requests at each co-actor distance, -1 for unreachable pairs."""
    answers = g.bidirectional_distances(_graph(spark, base_dir), _requests(spark, base_dir))
    return answers.groupBy("distance").agg(F.count(F.lit(1)).alias("n_requests"))


def shortest_path_query(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = g.shortest_paths(_graph(spark, base_dir), _requests(spark, base_dir))
    return paths.select("query_id", _joined(F.col("path")).alias("path"))


def credit_path_query(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = g.credit_paths(_graph(spark, base_dir), _requests(spark, base_dir))
    return paths.select("query_id", _joined(F.col("path")).alias("path"))


def meeting_vertex_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.meeting_vertices(_graph(spark, base_dir), _requests(spark, base_dir), radius=3)


def actor_components_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.components(_credits(spark, base_dir))


def actor_closeness_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many actors each actor can reach, and how many hops away they are on average."""
    return closeness(_credits(spark, base_dir))


def actor_core_numbers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each actor lies in the densely linked core of the co-actor graph."""
    return core_numbers(_credits(spark, base_dir))


def member_suggestions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each member, the five others with most contacts in common who are not linked to them yet."""
    return suggestions(read_table(spark, base_dir, "member_links", ["member_a", "member_b"]))


# Plain-SQL statements of the same results ------------------------------------------------

_EDGES_CTE = """
c AS (SELECT DISTINCT actor_id, movie_id FROM cast_credits WHERE actor_id IS NOT NULL AND movie_id IS NOT NULL),
e AS (SELECT DISTINCT a.actor_id AS u, b.actor_id AS v FROM c a JOIN c b USING (movie_id) WHERE a.actor_id <> b.actor_id)"""


def _reach_cte(sources: str, limit: str = "") -> str:
    return f"""
r(src, node, d) USING KEY (src, node) AS (
  SELECT DISTINCT src, src, 0 FROM ({sources}) s
  UNION
  SELECT r.src, e.v, r.d + 1 FROM r JOIN e ON e.u = r.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.src = r.src AND x.node = e.v){limit})"""


_FROM_SOURCES = _reach_cte("SELECT src FROM distance_requests")

ADJACENCY_LISTS_SQL = """
SELECT 'actor' AS side, actor_id AS id, list_sort(list(movie_id)) AS neighbors
FROM cast_credits WHERE actor_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY actor_id
UNION ALL
SELECT 'movie', movie_id, list_sort(list(actor_id))
FROM cast_credits WHERE actor_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id
"""

CO_ACTORS_SQL = f"WITH {_EDGES_CTE} SELECT u, v FROM e"

CO_ACTOR_COUNTS_SQL = f"""
WITH {_EDGES_CTE}
SELECT a.actor_id, count(e.v) AS n_co_actors
FROM (SELECT DISTINCT actor_id FROM c) a LEFT JOIN e ON e.u = a.actor_id
GROUP BY a.actor_id
"""

UNDIRECTED_EDGES_SQL = CO_ACTORS_SQL

BFS_LEVELS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {_FROM_SOURCES}
SELECT src, node AS actor_id, CAST(d AS BIGINT) AS distance FROM r
"""

REACHABLE_COUNTS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {_FROM_SOURCES}
SELECT src, CAST(d AS BIGINT) AS distance, count(*) AS n_actors FROM r GROUP BY src, d
"""

BFS_TREE_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {_FROM_SOURCES}
SELECT r.src, r.node, CAST(coalesce(min(p.node), -1) AS BIGINT) AS parent, CAST(r.d AS BIGINT) AS distance
FROM r
LEFT JOIN e ON e.v = r.node
LEFT JOIN r p ON p.src = r.src AND p.node = e.u AND p.d = r.d - 1
GROUP BY r.src, r.node, r.d
"""

_DISTANCE_SELECT = """
SELECT q.query_id, q.src, q.dst,
       CAST(CASE WHEN q.src = q.dst THEN 0 ELSE coalesce(min(r.d), -1) END AS BIGINT) AS distance
FROM distance_requests q LEFT JOIN r ON r.src = q.src AND r.node = q.dst
GROUP BY q.query_id, q.src, q.dst
"""

ACTOR_DISTANCE_BATCH_SQL = f"WITH RECURSIVE {_EDGES_CTE}, {_FROM_SOURCES} {_DISTANCE_SELECT}"

BIDIRECTIONAL_DISTANCE_SQL = ACTOR_DISTANCE_BATCH_SQL

ACTOR_DISTANCE_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
{_reach_cte(f"SELECT src FROM distance_requests WHERE query_id = {SINGLE_REQUEST_ID}")}
SELECT q.src, q.dst,
       CAST(CASE WHEN q.src = q.dst THEN 0 ELSE coalesce(min(r.d), -1) END AS BIGINT) AS distance
FROM distance_requests q LEFT JOIN r ON r.src = q.src AND r.node = q.dst
WHERE q.query_id = {SINGLE_REQUEST_ID}
GROUP BY q.query_id, q.src, q.dst
"""

_PARENTS_CTE = """
tree AS MATERIALIZED (
  SELECT r.src, r.node, min(p.node) AS parent, r.d
  FROM r JOIN e ON e.v = r.node JOIN r p ON p.src = r.src AND p.node = e.u AND p.d = r.d - 1
  GROUP BY r.src, r.node, r.d)"""

SHORTEST_PATH_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {_FROM_SOURCES}, {_PARENTS_CTE},
walk(query_id, src, cur, path) AS (
  SELECT q.query_id, q.src, q.dst, CAST(q.dst AS VARCHAR)
  FROM distance_requests q JOIN r ON r.src = q.src AND r.node = q.dst
  UNION ALL
  SELECT w.query_id, w.src, t.parent, CAST(t.parent AS VARCHAR) || ' ' || w.path
  FROM walk w JOIN tree t ON t.src = w.src AND t.node = w.cur)
SELECT q.query_id, w.path
FROM distance_requests q LEFT JOIN walk w ON w.query_id = q.query_id AND w.cur = q.src
"""

CREDIT_PATH_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {_FROM_SOURCES}, {_PARENTS_CTE},
link AS MATERIALIZED (SELECT a.actor_id AS u, b.actor_id AS v, min(a.movie_id) AS m FROM c a JOIN c b USING (movie_id) GROUP BY 1, 2),
walk(query_id, src, cur, path) AS (
  SELECT q.query_id, q.src, q.dst, CAST(q.dst AS VARCHAR)
  FROM distance_requests q JOIN r ON r.src = q.src AND r.node = q.dst
  UNION ALL
  SELECT w.query_id, w.src, t.parent, CAST(t.parent AS VARCHAR) || ' ' || CAST(l.m AS VARCHAR) || ' ' || w.path
  FROM walk w JOIN tree t ON t.src = w.src AND t.node = w.cur JOIN link l ON l.u = t.parent AND l.v = w.cur)
SELECT q.query_id, w.path
FROM distance_requests q LEFT JOIN walk w ON w.query_id = q.query_id AND w.cur = q.src
"""

MEETING_VERTEX_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
{_reach_cte("SELECT src FROM distance_requests UNION SELECT dst FROM distance_requests", " AND r.d < 3")}
SELECT q.query_id, CAST(coalesce(min(a.node), -1) AS BIGINT) AS meet
FROM distance_requests q
LEFT JOIN (r a JOIN r b ON a.node = b.node) ON a.src = q.src AND b.src = q.dst
GROUP BY q.query_id
"""

DISTANCE_HISTOGRAM_SQL = f"""
SELECT distance, count(*) AS n_requests FROM ({ACTOR_DISTANCE_BATCH_SQL}) GROUP BY distance
"""

MEMBER_SUGGESTIONS_SQL = """
WITH link AS MATERIALIZED (
  SELECT member_a AS m, member_b AS o FROM member_links WHERE member_a <> member_b
  UNION SELECT member_b, member_a FROM member_links WHERE member_a <> member_b),
shared AS (
  SELECT a.m AS member_id, b.o AS suggested_id, count(*) AS n_common
  FROM link a JOIN link b ON a.o = b.m WHERE a.m <> b.o GROUP BY ALL),
ranked AS (
  SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY n_common DESC, suggested_id) AS rank, suggested_id, n_common
  FROM shared ANTI JOIN link ON m = member_id AND o = suggested_id)
SELECT * FROM ranked WHERE rank <= 5
"""
