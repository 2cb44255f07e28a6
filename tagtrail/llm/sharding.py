"""Sharding: cut the corpus into shards of nearly equal bytes that keep equal texts together.

Texts are hashed into a fixed number of units, which are never split. In order
of size, the units are cut into contiguous runs: a binary search finds the
smallest capacity for which filling shard after shard needs no more shards
than there are, and the cuts are where that filling makes them. All of it is
one expression over an array of units whose length doesn't depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import shared_dir

#: Atomic groups of texts. A shard's size is off by about one unit, 1/16384 of the corpus.
UNITS = 1 << 14

#: Parts of a shard whose rows are numbered independently.
CELLS = 1 << 12


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def minimax_cuts(sizes: Column, shards: int) -> Column:
    """First position (from 0) of each shard but the first, for an array of group sizes in descending order.

    A group of more than a fair share of what is left has a shard of its own;
    the others then share the rest evenly instead of filling up to its size. Within
    the smallest capacity that is enough, shards are cut nearest to equal totals.
    """
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    # No more than shards - 1 groups can each exceed a fair share.
    alone = _let(
        total,
        lambda t: F.aggregate(
            F.slice(sizes, 1, shards - 1) if shards > 1 else F.slice(sizes, 1, 0),
            F.struct(F.lit(0).alias("n"), t.alias("rest"), F.lit(True).alias("open")),
            lambda a, x: F.when(
                a["open"] & (x * (F.lit(shards) - a["n"]) > a["rest"]),
                F.struct((a["n"] + 1).alias("n"), (a["rest"] - x).alias("rest"), F.lit(True).alias("open")),
            ).otherwise(F.struct(a["n"].alias("n"), a["rest"].alias("rest"), F.lit(False).alias("open"))),
        ),
    )

    def filled(sizes: Column, capacity: Column) -> Column:
        """Where greedy filling begins a new shard: so many groups fit into the first one, two, ..."""
        begun = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("fill"), F.array().cast("array<int>").alias("cuts"))
        return F.aggregate(
            sizes,
            begun,
            lambda a, x: F.when(
                a["fill"] + x <= capacity,
                F.struct((a["at"] + 1).alias("at"), (a["fill"] + x).alias("fill"), a["cuts"].alias("cuts")),
            ).otherwise(
                F.struct((a["at"] + 1).alias("at"), x.alias("fill"), F.array_append(a["cuts"], a["at"]).alias("cuts"))
            ),
            lambda a: a["cuts"],
        )

    def cut(rest: Column, alone: Column, capacity: Column, last: Column) -> Column:
        """Begin new shards nearest to equal running totals, as far as the capacity allows.

        ``last`` says how many groups fit into the last shard, the last two and so on.
        """
        left = F.lit(shards) - alone["n"]

        def begins(a: Column, x: Column) -> Column:
            after = left - F.size(a["cuts"]) - 1
            fair = (a["before"] + x / 2) * left > alone["rest"].cast("double") * (F.size(a["cuts"]) + 1)
            room = F.size(rest) - a["at"] <= F.coalesce(F.get(last, after - 1), F.size(rest))
            return (a["fill"] + x > capacity) | ((a["fill"] > 0) & (after > 0) & fair & room)

        def step(a: Column, x: Column) -> Column:
            moved = [(a["at"] + 1).alias("at"), (a["before"] + x).alias("before")]
            new = F.struct(*moved, x.alias("fill"), F.array_append(a["cuts"], a["at"] + alone["n"]).alias("cuts"))
            return F.when(begins(a, x), new).otherwise(F.struct(*moved, (a["fill"] + x).alias("fill"), a["cuts"].alias("cuts")))

        zero = F.lit(0).cast("long")
        begun = F.struct(F.lit(0).alias("at"), zero.alias("before"), zero.alias("fill"), F.array().cast("array<int>").alias("cuts"))
        return F.aggregate(rest, begun, step, lambda a: a["cuts"])

    def needed(rest: Column, capacity: Column) -> Column:
        return F.aggregate(
            rest,
            F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("fill")),
            lambda a, x: F.when(
                a["fill"] + x <= capacity, F.struct(a["n"].alias("n"), (a["fill"] + x).alias("fill"))
            ).otherwise(F.struct((a["n"] + 1).alias("n"), x.alias("fill"))),
            lambda a: a["n"],
        )

    def search(rest: Column, alone: Column) -> Column:
        """Halve the range between the largest group and everything until one capacity is left."""
        left = F.lit(shards) - alone["n"]

        def halve(range_: Column, _: Column) -> Column:
            middle = F.floor((range_["low"] + range_["high"]) / 2).cast("long")
            return F.when(range_["low"] >= range_["high"], range_).otherwise(
                _let(
                    middle,
                    lambda m: F.when(
                        needed(rest, m) <= left, F.struct(range_["low"].alias("low"), m.alias("high"))
                    ).otherwise(F.struct((m + 1).alias("low"), range_["high"].alias("high"))),
                )
            )

        full = F.struct(F.coalesce(F.get(rest, F.lit(0)), F.lit(0).cast("long")).alias("low"), alone["rest"].alias("high"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(63)), full, halve, lambda r: r["high"])

    def cuts(alone: Column) -> Column:
        rest = F.slice(sizes, alone["n"] + 1, F.greatest(F.size(sizes), F.lit(1)))
        own = F.filter(F.sequence(F.lit(0), F.lit(shards)), lambda i: (i > 0) & (i <= alone["n"]))

        def within(r: Column, capacity: Column) -> Column:
            return _let(filled(F.reverse(r), capacity), lambda last: cut(r, alone, capacity, last))

        return _let(rest, lambda r: F.concat(own, _let(search(r, alone), lambda c: within(r, c))))

    return _let(alone, cuts)


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    Rows with equal texts share a shard; null texts count as one empty text.
    Shards can stay empty when there are fewer groups of texts than shards.
    """
    shared_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.pmod(F.xxhash64(whole), F.lit(UNITS)).cast("int").alias("unit"),
    ).checkpoint()

    # Both tables have at most UNITS rows.
    units = rows.groupBy("unit").agg(F.sum("size").alias("bytes"))
    ordered = units.agg(F.sort_array(F.collect_list(F.struct("bytes", "unit")), asc=False).alias("units"))
    cuts = ordered.withColumn("sizes", F.col("units.bytes")).withColumn("cuts", minimax_cuts(F.col("sizes"), shards))
    placed = cuts.select("cuts", F.posexplode("units").alias("at", "own")).select(
        F.col("own.unit").alias("unit"), F.size(F.filter("cuts", lambda c: c <= F.col("at"))).alias("shard")
    )

    cell = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(CELLS)).cast("int")
    rows = rows.join(F.broadcast(placed), "unit").withColumn("cell", cell)
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    # At most CELLS rows for each shard.
    cells = cells.select("shard", "cell", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "text_crc32", "size"))
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(cells), ["shard", "cell"])
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
    )
