"""Near-duplicate texts: groups linked by the Jaccard similarity of their word n-grams.

Documents whose n-gram sets overlap enough must share some of their first
n-grams under any fixed order of all n-grams, and more of them the more alike
their sizes are. Candidates have to pass this test under several orders before
their texts are compared. All orders put rare n-grams first, by a frequency
sketch of the whole corpus, and break ties by different hashes; an inexact
frequency makes an order less selective but never wrong.

Sets that are equal are joined first. A crowd of near copies shares its
n-grams, so comparing all pairs would grow with its square. Instead each set
is first compared with the most central one of those it shares n-grams with,
which links most of the crowd. Then only pairs that are still in different
groups are left to try, and all of them are tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.operators.components import connected_components
from tagtrail.session import fresh_path, shared_dir

#: Counters of the frequency sketch for each document, and at most: as sent to the executors, they take 16 MB.
COUNTERS_PER_DOCUMENT, MOST_COUNTERS = 16, 1 << 24

#: Documents that one task counts, on average. More data means more tasks, not longer ones.
DOCUMENTS_IN_TASK = 200_000

#: Counters that travel in one row.
CHUNK = 1 << 16

#: Global orders under which candidates must agree.
ORDERS = 3

#: Ids that may be sent to every executor: about 50 MB as a hash table.
BROADCAST_IDS = 1_000_000

_ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_SIGNATURE = f"struct<n:int,digest:binary,{','.join(f'p{k}:array<int>' for k in range(ORDERS))}>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams.

    Words are parted by ASCII white space and the case of A to Z doesn't
    count. A shorter text is one n-gram of all its words; without words there
    is none.
    """
    own = text.lower().split()
    if len(own) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(own), seed=len(own))] if own else [], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    joint = np.zeros(len(own) - words + 1, np.uint64)
    for k in range(words):
        joint = _mixed(joint + each[k : len(own) - words + 1 + k])
    return np.unique(joint)


def _count(words: int, counters: int):
    """How often each counter's n-grams occur in a task's documents, in chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int32)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, shingles(text.as_py() or b"", words) & np.uint64(counters - 1), 1)
        for i in range(0, counters, CHUNK):
            if counts[i : i + CHUNK].any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([counts[i : i + CHUNK].tobytes()])], ["at", "counts"])

    return run


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tasks' counts, which come in order of ``at``, and keep twice their binary logarithm."""
    at, total = None, np.zeros(CHUNK, np.int64)

    def done() -> pa.RecordBatch:
        level = np.round(2 * np.log2(total + 1)).astype(np.uint8)
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([level.tobytes()])], ["at", "levels"])

    for batch in batches:
        for own, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if own != at:
                if at is not None:
                    yield done()
                at, total = own, np.zeros(CHUNK, np.int64)
            total += np.frombuffer(counts.as_py(), np.int32)
    if at is not None:
        yield done()


def _frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    documents = texts.count()
    counters = min(MOST_COUNTERS, 1 << max(16, (COUNTERS_PER_DOCUMENT * documents).bit_length()))
    # Fewer, longer tasks make fewer sketches to merge.
    tasks = texts.select("text").coalesce(max(2 * texts.sparkSession.sparkContext.defaultParallelism, documents // DOCUMENTS_IN_TASK))
    counts = tasks.mapInArrow(_count(words, counters), "at int, counts binary")
    merged = counts.repartition("at").sortWithinPartitions("at").mapInArrow(_levels, "at int, levels binary")
    levels = np.zeros(counters, np.uint8)
    for row in merged.toLocalIterator():
        levels[row.at : row.at + CHUNK] = np.frombuffer(row.levels, np.uint8)
    return levels


def _signatures(levels, words: int, percent: int):
    """Size, digest and first n-grams under every order for each text."""

    def run(texts: pa.Array) -> pa.Array:
        sizes, digests, prefixes = [], [], [[] for _ in range(ORDERS)]
        for text in texts:
            own = shingles(text.as_py() or b"", words)
            n = len(own)
            sizes.append(n)
            digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            first = n + percent * -n // 100 + 1 if n else 0
            rank = levels.value[own & np.uint64(len(levels.value) - 1)].astype(np.uint64) << np.uint64(56)
            for k in range(ORDERS):
                order = rank | (_mixed(own * _ODD[k]) >> np.uint64(8))
                least = np.argpartition(order, first - 1)[:first] if n else []
                least = own[least][np.argsort(order[least])] if n else own
                prefixes[k].append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
        lists = [
            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, p)]), pa.int32()), pa.array(np.concatenate([*p, np.array([], np.int32)])))
            for p in prefixes
        ]
        fields = [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), *lists]
        return pa.StructArray.from_arrays(fields, ["n", "digest", *(f"p{k}" for k in range(ORDERS))])

    return F.arrow_udf(run, _SIGNATURE)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Common n-grams that sets of these sizes need for the similarity."""
    return F.ceil((n + m) * percent / (100 + percent) - 1e-9)


def _common(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def _similar(words: int, percent: int):
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, known = [], None, None
        for a, b in zip(left, right, strict=True):
            a, b = a.as_py() or b"", b.as_py() or b""
            if b != last:  # a central text comes many times in a row
                last, known = b, shingles(b, words)
            own = shingles(a, words)
            common = len(np.intersect1d(own, known, assume_unique=True))
            out.append(100 * common >= percent * (len(own) + len(known) - common))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(run, "boolean")


def _stored(table: DataFrame) -> DataFrame:
    """``table``, written to the shared folder: columns of small numbers take much less room than in a checkpoint."""
    path = fresh_path(table.sparkSession, "near-duplicates")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _least_common(n: Column, m: Column, first_n: Column, first_m: Column, percent: int) -> Column:
    """n-grams that prefixes of these lengths share if sets of sizes ``n`` and ``m`` are similar.

    Behind the prefix that ends first, all n-grams can be common; those within it are counted.
    """
    return F.greatest(_needed(n, m, percent) - F.greatest(n - first_n, m - first_m), F.lit(1))


def _small_or_whole(ids: DataFrame) -> DataFrame:
    """``ids`` (stored rows of one column), marked for broadcast if they are few, so that texts needn't be shuffled to meet them."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar: first by all orders' prefixes, then by the texts."""

    pairs = pairs.checkpoint()
    tried = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().checkpoint()
    sets = sets.join(_small_or_whole(tried), "id")

    def side(name: str) -> DataFrame:
        own = [F.col("id").alias(name), F.col("n").alias(f"n_{name}"), *(F.col(f"p{k}").alias(f"p{k}_{name}") for k in range(ORDERS))]
        return sets.select(*own)

    least = _least_common(F.col("n_a"), F.col("n_b"), F.size("p0_a"), F.size("p0_b"), percent)
    near = pairs.join(side("a"), "a").join(side("b"), "b")
    for k in range(ORDERS):
        near = near.where(_common(F.col(f"p{k}_a"), F.col(f"p{k}_b")) >= least)
    near = near.select("a", "b").checkpoint()
    ids = near.select(F.col("a").alias("id")).union(near.select("b")).distinct().checkpoint()
    own = texts.join(_small_or_whole(ids), "id").checkpoint()
    both = near.join(own.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        own.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.where(_similar(words, percent)("text_a", "text_b")).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked when their sets of ``words``-word n-grams have
    100 * intersection >= ``percent`` * union. ``component_id`` is the
    smallest key reachable by links. Null texts and texts without words have
    no n-grams and no links. Rows with equal keys are one document in links;
    rows without a key are linked with nothing and have no component.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    levels = spark.sparkContext.broadcast(_frequency_levels(texts, words))
    signed = texts.select("id", _signatures(levels, words, percent)("text").alias("s")).select("id", "s.*")
    signed = _stored(signed)

    # Equal sets: the smallest id stands for all.
    linked = signed.where((F.col("n") > 0) & F.col("id").isNotNull())
    firsts = linked.groupBy("digest").agg(F.min("id").alias("id")).checkpoint()
    sets = linked.join(_small_or_whole(firsts.select("id").distinct().checkpoint()), "id")

    # One row for each first n-gram under the first order. A set so small that one more n-gram is too many has no partner.
    tokens = sets.where(F.col("n") * 100 >= (F.col("n") + 1) * percent).select("id", "n", F.size("p0").alias("first"), F.posexplode("p0").alias("at", "token"))
    central = tokens.groupBy("token").agg(F.min(F.struct("at", "id", "n")).alias("best"), F.count(F.lit(1)).alias("sets"))
    central = central.where(F.col("sets") > 1).select("token", F.col("best.id").alias("b"), F.col("best.n").alias("m"))

    def sizes_fit(n: Column, m: Column) -> Column:
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    # This first round may miss links, so it tries only pairs that show enough common n-grams in the lists one of them leads.
    tokens = _stored(tokens.join(central, "token"))
    tried = tokens.where((F.col("id") != F.col("b")) & sizes_fit(F.col("n"), F.col("m")))
    tried = tried.groupBy("id", "n", "first", "b", "m").agg(F.count(F.lit(1)).alias("shared"))
    first_m = F.col("m") - F.ceil(F.col("m") * percent / 100 - 1e-9) + 1
    tried = tried.where(F.col("shared") * 4 >= _least_common(F.col("n"), F.col("m"), F.col("first"), first_m, percent))
    tried = tried.groupBy("id").agg(F.max(F.struct("shared", "b")).alias("best")).select(F.col("id").alias("a"), F.col("best.b").alias("b"))
    first = _links(tried, sets, texts, words, percent)

    # What is left: pairs in different groups. In each token's list only sets outside its largest group look for partners.
    groups = connected_components(first).select(F.col("node").alias("id"), F.col("label").alias("group"))
    tokens = tokens.select("token", "id", "n", "at").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    tokens = _stored(tokens)
    counts = tokens.groupBy("token", "group").agg(F.count(F.lit(1)).alias("sets"))
    largest = counts.groupBy("token").agg(F.max(F.struct("sets", "group")).alias("best"), F.count(F.lit(1)).alias("groups"))
    largest = largest.where(F.col("groups") > 1).select("token", F.col("best.group").alias("largest"))
    tokens = tokens.join(largest, "token")
    seekers = tokens.where(F.col("group") != F.col("largest")).select("token", *(F.col(c).alias(f"{c}_a") for c in ("id", "n", "at", "group")))
    # Behind the shared token both sets must still hold enough.
    enough = F.least(F.col("n") - F.col("at"), F.col("n_a") - F.col("at_a")) >= _needed(F.col("n"), F.col("n_a"), percent)
    once = (F.col("group") == F.col("largest")) | (F.col("id_a") < F.col("id"))
    pairs = seekers.join(tokens, "token").where((F.col("group") != F.col("group_a")) & once & sizes_fit(F.col("n"), F.col("n_a")) & enough)
    pairs = pairs.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()
    second = _links(pairs, sets, texts, words, percent)

    groups = connected_components(first.union(second)).select(F.col("node").alias("first"), F.col("label"))
    same = firsts.select("digest", F.col("id").alias("first")).join(groups, "first", "left")
    same = same.select("digest", F.coalesce("label", "first").alias("label"))
    own = F.when(F.col("id").isNotNull(), F.coalesce(F.when(F.col("n") > 0, F.col("label")), F.col("id")))
    return signed.select("id", "n", "digest").join(same, "digest", "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), own.alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller key. Texts without words and rows without a key stay."""
    groups = near_duplicates(docs.select(key, text), words, percent, key, text)
    others = groups.where(F.col("component_id") != F.col(key)).select(key).distinct().checkpoint()
    return docs.join(_small_or_whole(others), key, "left_anti")
