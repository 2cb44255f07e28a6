"""What customers look at, put into carts and buy, across sessions and browsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.params import param_double, param_int, param_string
from tagtrail.functions.web import micros_to_timestamp
from tagtrail.plans.tables import for_lookup
from tagtrail.session import shared_dir


def clean_export(events: DataFrame) -> DataFrame:
    """Every event once, with all its columns and ``copies``, the rows merged into it.

    Intraday shards are left out where the day's own shard has arrived. Rows
    are merged if they agree in every column. Most events occur once, so only
    rows whose hash occurs again are brought together and compared whole.
    """
    shared_dir(events.sparkSession)
    prefix = "intraday_"
    # One row for each exported day.
    days = events.where(~F.col("table_suffix").startswith(prefix)).select(F.concat(F.lit(prefix), "table_suffix").alias("table_suffix"))
    counted = events.join(days.distinct().checkpoint(), "table_suffix", "left_anti")
    hashed = counted.withColumn("_hash", F.xxhash64(*events.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("_hash").checkpoint()
    lookup = for_lookup(repeated)
    once = hashed.join(lookup, "_hash", "left_anti").select(*events.columns, F.lit(1).cast("long").alias("copies"))
    again = hashed.join(lookup, "_hash", "left_semi").groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return once.unionByName(again)


#: Products of one visitor that are paired in one go.
PAIRED_AT_ONCE = 1_000


def viewed_together(events: DataFrame, top: int = 10, paired_at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """For each product page the ``top`` others that most of its visitors also viewed.

    A visitor's pages are dealt into blocks and paired block by block, so that
    the pairs of a visitor who saw every page are made by many tasks.
    """
    item = F.regexp_extract(param_string("page_location"), "^[^?#]*", 0).alias("item")
    views = events.where((F.col("event_name") == "view_item") & F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", item)
    views = views.where(F.col("item").isNotNull()).distinct()
    blocks = F.ceil(F.count(F.lit(1)) / paired_at_once).cast("int").alias("blocks")
    placed = views.join(views.groupBy("user_pseudo_id").agg(blocks), "user_pseudo_id")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    one = placed.select("user_pseudo_id", "item", F.col("block").alias("a"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("b"))
    other = placed.select("user_pseudo_id", F.col("item").alias("other"), F.explode(F.sequence(F.lit(0), "block")).alias("a"), F.col("block").alias("b"))
    both = one.join(other, ["user_pseudo_id", "a", "b"]).where((F.col("a") < F.col("b")) | (F.col("item") < F.col("other")))
    # Each pair is counted once and then read from both sides.
    pairs = both.groupBy(F.least("item", "other").alias("item"), F.greatest("item", "other").alias("other_item"))
    pairs = pairs.agg(F.count(F.lit(1)).alias("viewers_both"))
    sides = F.array(F.struct("item", "other_item"), F.struct(F.col("other_item").alias("item"), F.col("item").alias("other_item")))
    pairs = pairs.select(F.explode(sides).alias("side"), "viewers_both").select("side.*", "viewers_both")
    order = Window.partitionBy("item").orderBy(F.desc("viewers_both"), "other_item")
    visitors = views.groupBy("item").agg(F.count(F.lit(1)).alias("visitors"))
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(visitors, "item")
    return ranked.select("item", "rank", "other_item", "viewers_both", (F.col("viewers_both") / F.col("visitors")).alias("share"))


def _nulls_last(*columns: str) -> list[Column]:
    """Fields that sort by ``columns`` with NULLs after everything else."""
    return [f for c in columns for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def order_attribution(events: DataFrame) -> DataFrame:
    """Each order with its buyer's first and last campaign touch up to then.

    A touch is any event that carries a source. A buyer's touches and orders are
    passed once in order of time, with the touches so far in running totals, so
    the work grows with their number and not with its square.
    """
    revenue = F.col("ecommerce.purchase_revenue_in_usd")
    orders = events.where(F.col("event_name") == "purchase").select(
        param_string("transaction_id").alias("transaction_id"), "event_timestamp", "user_pseudo_id", revenue.alias("revenue_usd"), (-revenue).alias("less")
    )
    earliest = F.min(F.struct("event_timestamp", *_nulls_last("user_pseudo_id", "less"), "revenue_usd"))
    orders = orders.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(earliest.alias("o"))
    orders = orders.select("transaction_id", "o.user_pseudo_id", F.col("o.event_timestamp").alias("ordered"), "o.revenue_usd")

    campaign = ["source", "medium", "campaign"]
    touches = events.select(
        "user_pseudo_id", "event_timestamp", param_int("ga_session_id").alias("session"), *(param_string(c).alias(c) for c in campaign)
    ).where(F.col("source").isNotNull() & F.col("user_pseudo_id").isNotNull())
    touches = touches.distinct()
    # A session counts from its first touch on.
    sessions = touches.where(F.col("session").isNotNull()).groupBy("user_pseudo_id", "session").agg(F.min("event_timestamp").alias("event_timestamp"))
    which = _nulls_last(*campaign)
    first, last = F.struct("event_timestamp", *which), F.struct((-F.col("event_timestamp")).alias("latest"), *which)
    steps = (
        touches.select("user_pseudo_id", "event_timestamp", first.alias("first"), last.alias("last"))
        .unionByName(sessions.select("user_pseudo_id", "event_timestamp", F.lit(1).alias("starts")), allowMissingColumns=True)
        .unionByName(orders.withColumn("event_timestamp", F.col("ordered")).where("user_pseudo_id is not null"), allowMissingColumns=True)
    )
    is_order = F.col("transaction_id").isNotNull()
    so_far = Window.partitionBy("user_pseudo_id").orderBy("event_timestamp", is_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {"first": F.min("first").over(so_far), "last": F.min("last").over(so_far), "touch_sessions": F.count("starts").over(so_far)}
    out = steps.withColumns(totals).where(is_order)
    out = out.unionByName(orders.where("user_pseudo_id is null").withColumn("touch_sessions", F.lit(0)), allowMissingColumns=True)
    return out.select(
        "transaction_id",
        "user_pseudo_id",
        micros_to_timestamp(F.col("ordered")).alias("ordered_at"),
        "revenue_usd",
        *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in campaign),
        "touch_sessions",
    )


def abandoned_carts(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Per person and currency what went into the cart since their last purchase on any browser.

    ``persons`` has ``user_pseudo_id`` and ``person_key``, as from identity stitching.
    """
    amount = F.coalesce(param_double("value"), param_int("value").cast("double"))
    steps = ["add_to_cart", "begin_checkout", "purchase"]
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "user_id",
        "event_timestamp",
        F.when(F.col("event_name").isin(steps), F.col("event_name")).alias("step"),
        F.upper(F.trim(param_string("currency"))).alias("currency"),
        amount.alias("amount"),
    )
    rows = rows.join(persons.select("user_pseudo_id", "person_key"), "user_pseudo_id")

    def latest(step: str) -> Column:
        return F.max(F.when(F.col("step") == step, F.col("event_timestamp")))

    people = rows.groupBy("person_key").agg(
        latest("purchase").alias("bought"), latest("begin_checkout").alias("checkout"), F.max("user_id").alias("user_id")
    )
    cart = rows.where(F.col("step") == "add_to_cart").select("person_key", "user_pseudo_id", "event_timestamp", "currency", "amount").distinct()
    left = cart.join(people, "person_key").where(F.col("bought").isNull() | (F.col("event_timestamp") > F.col("bought")))
    carts = left.groupBy("person_key", "currency", "checkout", "user_id").agg(
        F.count(F.lit(1)).alias("additions"),
        F.sum("amount").alias("cart_value"),
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
    )
    return carts.select(
        "person_key",
        "currency",
        "additions",
        "cart_value",
        micros_to_timestamp(F.col("first")).alias("first_added_at"),
        micros_to_timestamp(F.col("last")).alias("last_added_at"),
        F.coalesce(F.col("checkout") >= F.col("first"), F.lit(False)).alias("checkout_started"),
        "user_id",
    )
