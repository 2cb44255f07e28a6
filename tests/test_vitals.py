import pytest
from compare import assert_same, duck

from tagtrail.operators.vitals import SQL, SUMMARY_COLUMNS
from tagtrail.plans import jobs


@pytest.mark.parametrize("name", sorted(SQL))
def test_vitals_jobs_match_sql(spark, medium, name):
    assert_same(getattr(jobs, name)(spark, medium), medium, SQL[name])


@pytest.mark.parametrize("name", ["web_vitals_summary", "ttfb_distribution", "vitals_by_connection", "vitals_p75_by_browser_version"])
def test_vitals_jobs_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SQL[name])


def test_summary_columns(spark, small):
    assert jobs.web_vitals_summary(spark, small).columns == SUMMARY_COLUMNS


def test_ttfb_counts_add_up(spark, medium):
    hist = jobs.ttfb_distribution(spark, medium).agg({"page_views": "sum"}).first()[0]
    nulls = jobs.ttfb_null_report(spark, medium).agg({"page_views": "sum"}).first()[0]
    total = duck(medium, "SELECT count(*) AS n FROM export_events WHERE event_name = 'TTFB'")["n"][0]
    assert hist + nulls == total


def test_approx_p75_within_rank_error(spark, medium):
    from pyspark.sql import functions as F

    from tagtrail.operators.vitals import metric_instances

    inst = metric_instances(jobs.export(spark, medium))
    approx = jobs.vitals_p75_approx_by_page(spark, medium)
    j = inst.join(approx, ["page_path", "metric_name"]).groupBy("page_path", "metric_name").agg(
        F.first("instances").alias("n"),
        F.count_if(F.col("value") <= F.col("p75")).alias("le"),
        F.count_if(F.col("value") >= F.col("p75")).alias("ge"),
    )
    bad = j.where((F.col("le") < 0.74 * F.col("n")) | (F.col("ge") < 0.24 * F.col("n"))).count()
    assert bad == 0
    exact = jobs.vitals_p75_by_page(spark, medium)
    assert approx.count() == exact.count()


def test_exact_quantile_matches_sorting(spark):
    import random

    from tagtrail.operators.quantiles import exact_quantile, nearest_rank_position

    rnd = random.Random(7)
    rows = []
    for g, n in (("hot", 5000), ("a", 1), ("b", 2), (None, 7), ("dup", 300)):
        for _ in range(n):
            rows.append((g, float(rnd.randint(0, 50)) if g == "dup" else rnd.random() * 1000))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q) for r in exact_quantile(df, ["g"], "v", 0.75, "q").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == (len(vals), vals[nearest_rank_position(len(vals), 0.75) - 1])
