"""Test generic operators on skewed and edge-case data, and check their query plans."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql.functions import avg, desc

from starcast.functions import stars
from starcast.functions.pair_ids import format_pair_id, parse_pair_id
from starcast.operators import keyed, profiling, ranking
from starcast.plans import profiling as profiling_queries
from starcast.plans.profiling_sql import NORMALIZE_RATINGS
from tests.comparison import assert_same_table, run_sql
from tests.tables import make_df

EXACT_PERIOD_COUNTS = """
SELECT period, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs
FROM (SELECT *, unnest([coalesce(strftime(rated_at, '%Y-%m'), 'unknown'), 'all']) AS period
      FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5)
GROUP BY period"""


def get_final_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_parse_and_format_pair_ids(spark):
    raw_ids = ["r007_c10", "r1c2", "x1_c2", "", None, "r1_c2\n", f"r{'9' * 19}_c1"]
    ids_df = make_df(spark, [(raw_id,) for raw_id in raw_ids], "id string")
    parsed_df = ids_df.withColumns(parse_pair_id("id", offset=-1))
    assert [row[0] for row in parsed_df.select(format_pair_id()).collect()] == [
        "r6_c9",
        *[None] * 6,
    ]


def test_rounding_and_clipping(spark):
    df = make_df(spark, [(2.5,), (3.5,), (-0.2,), (1e300,), (None,)], "x double")
    functions = (stars.star_below, stars.nearest_star, stars.star_above, stars.clip)
    assert df.select(*(function("x") for function in functions)).collect() == [
        (2, 2, 3, 2.5),
        (3, 4, 4, 3.5),
        (-1, 0, 0, 1),
        (1e300, 1e300, 1e300, 5),
        (None, None, None, None),
    ]


def test_star_median_and_grouped_median_are_exact(spark):
    rng = random.Random(0)
    groups = {
        key: [rng.randint(1, 5) for _ in range(1 + key % 8)] for key in range(200)
    }
    rating_rows = [(key, value) for key, group in groups.items() for value in group]
    df = make_df(spark, rating_rows, "key int, rating int")
    expected = {key: median(group) for key, group in groups.items()}
    assert dict(df.groupBy("key").agg(stars.star_median()).collect()) == expected

    groups[-1] = [3 + rng.gauss(0, 0.002) for _ in range(1000)]
    df = make_df(
        spark,
        [(k, v) for k, group in groups.items() for v in group],
        "key int, x double",
    )
    expected[-1] = median(groups[-1])
    assert dict(ranking.grouped_median(df, "key", "x").collect()) == expected


def test_group_positions_are_correct_across_partitions(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 7) AS key", "id")
    ranked_pdf = ranking.with_group_position(df, "key", [desc("id")]).toPandas()
    grouped_ids = ranked_pdf.groupby("key").id
    assert (ranked_pdf.position == grouped_ids.rank(ascending=False) - 1).all()
    assert (ranked_pdf.group_size == grouped_ids.transform("size")).all()


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_below_and_above_salting_threshold(spark, k):
    top_df = ranking.top_k(
        spark.range(5000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], k
    )
    assert sorted(top_df.select("id", "rank").collect()) == [
        (i, i // 2 + 1) for i in range(2 * k)
    ]


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(1) AS x"
    )
    joined_df = keyed.lookup(
        skewed_df, skewed_df.groupBy("key").agg(avg("x").alias("mean")), "key"
    )
    assert "skew=true" in get_final_plan(joined_df.selectExpr("sum(x - mean)"), capsys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_final_plan(profiling_queries.rating_histogram(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(rating,1)" in plan and "rated_at" not in plan


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 names"):
        keyed.collect_bounded(spark.range(6), "names", limit=5)


def test_sketches_are_exact_at_low_cardinality(spark, awkward_dir):
    estimates_df = profiling_queries.approx_matrix_summary(spark, awkward_dir)
    assert_same_table(estimates_df, run_sql(EXACT_PERIOD_COUNTS, awkward_dir))


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    events_df = spark.range(300_000).selectExpr(
        "id div 3 AS user_id",
        "id % 3 AS movie_id",
        "make_timestamp_ntz(2024, 1 + id % 2, 1, 0, 0, 0) AS rated_at",
    )

    def collect_estimates(df):
        sketches_df = profiling.build_monthly_sketches(df)
        return sorted(
            profiling.estimate_distinct_counts(sketches_df).drop("n_rows").collect()
        )

    baseline = collect_estimates(events_df)
    assert baseline[-1][1:] == pytest.approx((100_000, 3, 300_000), rel=0.05)
    assert (
        collect_estimates(
            events_df.union(events_df.where("user_id < 40000")).repartition(5)
        )
        == baseline
    )


def test_approximate_medians_are_within_rank_tolerance(spark, medium_dir):
    medians_pdf = profiling_queries.approx_rescaled_movie_medians(
        spark, medium_dir
    ).toPandas()
    ratings_pdf = (
        run_sql(NORMALIZE_RATINGS, medium_dir)
        .to_pandas()
        .merge(medians_pdf, on="movie_id")
    )
    diff = ratings_pdf.by_deviation - ratings_pdf["median"]
    assert (
        ratings_pdf.n_ratings
        == ratings_pdf.groupby("movie_id").rating.transform("size")
    ).all()
    assert (
        max(
            (signed_diff > 1e-9).groupby(ratings_pdf.movie_id).mean().max()
            for signed_diff in (diff, -diff)
        )
        <= 0.51
    )
