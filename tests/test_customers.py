"""Customer jobs on made-up rows with the expected results written out."""

from rows import event, frame

from tagtrail.operators import customers


def test_clean_export(spark):
    day, part = "20240101", "intraday_20240101"
    one = event("page_view", "2024-01-01T10:00:00", params=[("a", 1), ("b", 2)], suffix=day)
    other = event("page_view", "2024-01-01T10:00:00", params=[("b", 2), ("a", 1)], suffix=day)
    early = event("page_view", "2024-01-01T11:00:00", suffix=part)
    today = event("page_view", "2024-01-02T11:00:00", suffix="intraday_20240102")
    clean = customers.clean_export(frame(spark, [one, one, other, early, today]))
    assert sorted((r.table_suffix, r.copies) for r in clean.collect()) == [(day, 1), (day, 2), ("intraday_20240102", 1)]
    assert [r.copies for r in customers.clean_export(clean.drop("copies")).collect()] == [1, 1, 1]


def test_viewed_together(spark):
    seen = {"u1": "abc", "u2": "ab", "u3": "ac", "u4": "d", None: "ad"}
    rows = [event("view_item", "2024-01-01T10:00:00", user=u, params=[("page_location", f"/{i}?x=1")]) for u, items in seen.items() for i in items * 2]
    got = {(r.item, r.rank): (r.other_item, r.viewers_both, round(r.share, 3)) for r in customers.viewed_together(frame(spark, rows)).collect()}
    assert got == {
        ("/a", 1): ("/b", 2, 0.667), ("/a", 2): ("/c", 2, 0.667), ("/b", 1): ("/a", 2, 1.0),
        ("/b", 2): ("/c", 1, 0.5), ("/c", 1): ("/a", 2, 1.0), ("/c", 2): ("/b", 1, 0.5),
    }


def test_pairs_of_blocks_equal_pairs_at_once(spark):
    seen = {f"u{n}": range(0, 60, n) for n in (1, 2, 3, 7)}
    rows = [event("view_item", "2024-01-01T10:00:00", user=u, params=[("page_location", f"/{i}")]) for u, items in seen.items() for i in items]
    df = frame(spark, rows)
    at_once, in_blocks = (sorted(map(tuple, customers.viewed_together(df, 60, n).collect())) for n in (1000, 7))
    assert at_once == in_blocks and len(at_once) == 60 * 59


def test_order_attribution(spark):
    def touch(hour, source, session, medium=None):
        return event("page_view", f"2024-01-01T{hour:02d}:00:00", session=session, params=[("source", source), ("medium", medium)])

    def buy(hour, order, user="u1", usd=5.0):
        return event("purchase", f"2024-01-01T{hour:02d}:00:00", user=user, params=[("transaction_id", order)], ecommerce=(usd, usd))

    rows = [touch(8, "news", 1, "mail"), touch(9, "ads", 2), touch(9, "ads", 2, "cpc"), touch(12, "late", 3), buy(10, "A"), buy(10, "A", usd=7.0), buy(11, "A"), buy(10, "B", None), buy(7, "C")]
    got = {r.transaction_id: tuple(r)[3:] for r in customers.order_attribution(frame(spark, rows)).collect()}
    assert got == {
        "A": (7.0, "news", "mail", None, "ads", "cpc", None, 2),
        "B": (5.0, *[None] * 6, 0),
        "C": (5.0, *[None] * 6, 0),
    }


def test_abandoned_carts(spark):
    def step(name, hour, user, value=None, currency=None):
        return event(name, f"2024-01-01T{hour:02d}:00:00", user=user, params=[("value", value), ("currency", currency)], user_id="c1" if user == "b2" else None)

    rows = [
        step("add_to_cart", 8, "b1", 9.0, "eur"), step("purchase", 9, "b2", 9.0, "EUR"), step("add_to_cart", 10, "b1", 3, " eur"),
        step("add_to_cart", 10, "b1", 3, " eur"), step("add_to_cart", 11, "b2"), step("begin_checkout", 10, "b2"), step("add_to_cart", 7, "x", 1.5, "USD"),
    ]
    persons = spark.createDataFrame([("b1", "b1"), ("b2", "b1"), ("x", "x")], "user_pseudo_id string, person_key string")
    got = {(r.person_key, r.currency): (r.additions, r.cart_value, r.checkout_started, r.user_id) for r in customers.abandoned_carts(frame(spark, rows), persons).collect()}
    assert got == {("b1", "EUR"): (1, 3.0, True, "c1"), ("b1", None): (1, None, False, "c1"), ("x", "USD"): (1, 1.5, False, None)}
