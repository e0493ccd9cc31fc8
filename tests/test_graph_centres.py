"""Closeness of actors and suggested contacts against plain versions, also with small samples and many popular members."""

import functools
import operator
import random

import pytest
from meridian.operators.suggestions import suggestions
from meridian.plans import graph_queries as gq
from tests.helpers import assert_same_rows, duckdb_rows, frame_rows


def exact_closeness(credits):
    """Actors met within t hops as the bits of one number per actor, for t = 0, 1, ... until nothing changes."""
    casts, movies = {}, {}
    for actor, movie in credits:
        movies.setdefault(actor, set())
        if movie is not None:
            casts.setdefault(movie, set()).add(actor)
            movies[actor].add(movie)
    met, total, old = {a: 1 << i for i, a in enumerate(movies)}, dict.fromkeys(movies, 0), None
    hops = 0
    while met != old:
        old, hops = met, hops + 1
        seen = {m: functools.reduce(operator.or_, (old[a] for a in cast)) for m, cast in casts.items()}
        met = {a: functools.reduce(operator.or_, (seen[m] for m in own), old[a]) for a, own in movies.items()}
        for a in movies:
            total[a] += hops * (met[a].bit_count() - old[a].bit_count())
    return {a: (x.bit_count() - 1, total[a] / (x.bit_count() - 1) if x.bit_count() > 1 else None) for a, x in met.items()}


@pytest.mark.parametrize("popular", [1000, 12, 3, 0])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggestions_match_sql(spark, data_root, scale, popular):
    base = f"{data_root}/{scale}"
    links = spark.read.parquet(f"{base}/member_links.parquet").select("member_a", "member_b")
    assert_same_rows(frame_rows(suggestions(links, popular=popular)), duckdb_rows(gq.MEMBER_SUGGESTIONS_SQL, base, ["member_links"]))


def test_suggestions_around_crowded_members(spark, tmp_path):
    """Made-up network: two members know nearly everyone, so almost all suggestions come through them alone."""
    rng = random.Random(3)
    rows = [(hub, m) for hub in (1000, 1001) for m in range(300) if rng.random() < 0.8] + [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    rows += [(5, m) for m in range(6, 120)] + [(None, 4), (7, None), (8, 8), (400, 401)]
    links = spark.createDataFrame(rows, "member_a long, member_b long")
    links.write.parquet(f"{tmp_path}/member_links.parquet")
    want = duckdb_rows(gq.MEMBER_SUGGESTIONS_SQL.replace("FROM member_links", f"FROM read_parquet('{tmp_path}/member_links.parquet/*.parquet')"), str(tmp_path), [])
    assert_same_rows(frame_rows(suggestions(links, popular=50)), want)
