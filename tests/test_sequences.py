import pytest
from compare import assert_same, duck

from tagtrail.operators import sequences
from tagtrail.plans import jobs


@pytest.mark.parametrize("name", sorted(sequences.SQL))
def test_sequence_jobs_match_sql(spark, medium, name):
    assert_same(getattr(jobs, name)(spark, medium), medium, sequences.SQL[name])


@pytest.mark.parametrize("name", sorted(sequences.SQL))
def test_sequence_jobs_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, sequences.SQL[name])


def test_gap_sessions_independent_of_bucket_width(spark, medium):
    ev = jobs.export(spark, medium)
    a = sequences.gap_sessions(ev, bucket_micros=60 * 1_000_000)
    b = sequences.gap_sessions(ev, bucket_micros=7 * 24 * 3600 * 1_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gap_boundary_is_exclusive(spark):
    # Made-up rows: gaps of exactly 30 minutes and of 30 minutes plus 1 microsecond.
    from tagtrail.schema import EXPORT_SCHEMA

    g = sequences.GAP_MICROS
    rows = [("20240101", "20240101", t, "page_view", "u1", None, [], [], None, None, None, None, None)
            for t in (0, g, 2 * g + 1, 2 * g + 1)]
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    got = sorted((r.gap_index, r.events) for r in sequences.gap_sessions(df, bucket_micros=g // 7).collect())
    assert got == [(0, 2), (1, 2)]


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_identity_stitching_against_union_find(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = duck(root, "SELECT DISTINCT user_pseudo_id, user_id FROM export_events WHERE user_pseudo_id IS NOT NULL")
    browsers = set(rows["user_pseudo_id"])
    pairs = [("b" + u, "c" + c) for u, c in rows.itertuples(index=False) if c is not None]
    find = _components(pairs)
    members = {}
    for node in {"b" + b for b in browsers} | {n for p in pairs for n in p}:
        members.setdefault(find(node), set()).add(node)
    expected = {}
    for b in browsers:
        comp = members[find("b" + b)]
        expected[b] = (min(n for n in comp if n[0] == "b")[1:], sum(n[0] == "b" for n in comp),
                       sum(n[0] == "c" for n in comp))
    got = {r.user_pseudo_id: (r.person_key, r.browser_ids, r.customer_ids)
           for r in jobs.identity_stitching(spark, root).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    n = 300
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "src string, dst string")
    labels = sequences.connected_components(edges)
    assert labels.select("label").distinct().collect()[0][0] == "n0000"
    assert labels.count() == n + 1


def test_approx_bounds(spark, medium):
    exact_users = duck(medium, "SELECT event_date, count(DISTINCT user_pseudo_id) AS n FROM export_events GROUP BY 1")
    got = {r.event_date: r.users_estimate for r in jobs.approx_daily_users(spark, medium).collect()}
    assert set(got) == set(exact_users["event_date"])
    for d, n in exact_users.itertuples(index=False):
        assert abs(got[d] - n) <= 0.05 * n and (n > 0 or got[d] == 0)
    exact = duck(medium, """
        WITH v AS (SELECT split_part(list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value, '?', 1) AS p,
          user_pseudo_id u, list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value s
          FROM export_events WHERE event_name = 'page_view')
        SELECT p, count(*) AS views, count(DISTINCT CASE WHEN u IS NOT NULL AND s IS NOT NULL THEN (u, s) END) AS sessions
        FROM v WHERE p IS NOT NULL GROUP BY 1""")
    views = dict(zip(exact["p"], exact["views"]))
    total = sum(views.values())
    top = {r.path: r.views_estimate for r in jobs.approx_top_pages(spark, medium).collect()}
    assert len(top) == min(20, len(views))
    twentieth = sorted(views.values(), reverse=True)[min(19, len(views) - 1)]
    for p, v in views.items():
        if v > twentieth + 0.01 * total:
            assert p in top
    for p, v in top.items():
        assert abs(v - views[p]) <= 0.005 * total
    sess = {r.path: r.sessions_estimate for r in jobs.approx_sessions_by_page(spark, medium).collect()}
    exp_sess = {p: s for p, s in zip(exact["p"], exact["sessions"]) if s > 0}
    assert set(sess) == set(exp_sess)
    for p, s in exp_sess.items():
        assert abs(sess[p] - s) <= 0.05 * s + 2


def _auc(rows):
    pos = [p for y, p in rows if y]
    neg = [p for y, p in rows if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_propensity_auc(spark, folder, request):
    root = request.getfixturevalue(folder)
    out = jobs.purchase_propensity(spark, root)
    rows = [(r.label, r.probability) for r in out.collect()]
    assert all(0.0 <= p <= 1.0 for _, p in rows)
    if any(y for y, _ in rows) and not all(y for y, _ in rows):
        assert _auc(rows) >= 0.85
