"""Mixing sources to target weights through a hypergeometric splitting tree.

Every source gets a target number of words: its weight's share of the total, but at most
``MAX_REPEATS`` times its size; what that cap frees is shared among the others by weight.

A source's documents fall into blocks by a keyed hash of their ids, which permutes them.  Taking a
source r times and a bit means r passes over all its blocks and one over its first blocks, up to the
block border nearest to the target.  These block quotas are dealt to output shards by a tree: each node splits its shards in
halves and draws, without replacement, how many of each source's blocks go left (a multivariate
hypergeometric draw), so quotas are kept exactly and every shard mixes the sources by chance alone.
Shards take disjoint runs of blocks and are then shuffled on their own.

Only sums per source and block are shuffled, never texts.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import staged

MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Blocks per source: a large source misses its target by half a thousandth of its size at most.
BLOCKS = 1024
#: Rows of the plan (one per source and block) up to which every task gets the whole of it.
BROADCAST_ROWS = 200_000
SHARDS = 16
SEED = 20_240


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size) with one row per source.

    Sources take the weights in turn, ordered by code point, null last.  Sources are capped one by one in
    order of cap per weight: the first k are capped if sharing the rest by weight would lift the k-th above its cap.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = (F.col("source_size") * max_repeats).cast("double")
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = (sizes.withColumn("weight", turn).withColumn("limit", limit)
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("weights", F.sum("weight").over(everything))
              .withColumn("level", rest / open_weight)
              .withColumn("capped", F.col("level") * F.col("weight") > F.col("limit")))
    # The level at the first source below its cap holds for all that follow.
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return ranked.withColumn("target", F.when(F.col("capped"), F.col("limit")).otherwise(F.col("weight") * level)).select(
        "source", "source_size", "target")


def _uniform(*keys: Column) -> Column:
    """A number in (0, 1) fixed by the keys."""
    return (F.pmod(F.xxhash64(F.lit(SEED), *keys), F.lit(2**52)) + 0.5) / 2.0**52


def hypergeometric(marked: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones, by inverting ``uniform``.

    Weights follow from their neighbours' by a ratio, so no factorials are needed.  Values over 12 standard
    deviations from the mean, which together have a chance under 1e-30, are left out.
    """
    mean = marked * drawn / F.greatest(total, F.lit(1))
    spread = 12 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 12
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + spread)).cast("long")
    ratio = lambda k: ((marked - k) * (drawn - k)).cast("double") / ((k + 1) * (total - marked - drawn + k + 1))
    steps = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<long>"))

    def add(done: Column, k: Column) -> Column:
        weight = done["weight"] * ratio(k - 1)
        return F.struct(weight.alias("weight"), (done["sum"] + weight).alias("sum"))

    def pick(done: Column, k: Column, wanted: Column) -> Column:
        weight = done["weight"] * ratio(k - 1)
        return F.struct(weight.alias("weight"), (done["sum"] + weight).alias("sum"),
                        F.when(done["sum"] < wanted, k).otherwise(done["k"]).alias("k"))

    one = F.lit(1.0)
    wanted = uniform * F.aggregate(steps, F.struct(one.alias("weight"), one.alias("sum")), add, lambda done: done["sum"])
    begin = F.struct(one.alias("weight"), one.alias("sum"), low.alias("k"))
    return F.transform(F.array(wanted), lambda x: F.aggregate(
        steps, begin, lambda done, k: pick(done, k, x), lambda done: done["k"]))[0]


def split_quotas(quotas: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal each source's ``quota`` of blocks to shards: columns source, shard, first, blocks.

    ``shards`` must be a power of two.  A node draws each source's part in turn from what the sources before
    it left, so the parts follow the multivariate hypergeometric law.  The draws of one node depend on each
    other; nodes are independent, and the table has one row per source and node.
    """
    levels = shards.bit_length() - 1
    if shards != 1 << levels:
        raise ValueError("shards must be a power of two")
    ordered = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "quota")))
    tree = quotas.groupBy().agg(ordered.alias("sources")).withColumn("shard", F.lit(0))
    for _ in range(levels):
        count = F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["quota"])
        begin = F.struct(count.alias("total"), F.floor(count / 2).cast("long").alias("drawn"), F.array().cast("array<long>").alias("left"))

        def draw(state: Column, s: Column) -> Column:
            left = hypergeometric(s["quota"], state["total"], state["drawn"],
                                  _uniform(F.col("shard"), F.lit(_), s["source"]))
            return F.struct((state["total"] - s["quota"]).alias("total"), (state["drawn"] - left).alias("drawn"),
                            F.concat(state["left"], F.array(left)).alias("left"))

        drawn = tree.withColumn("left", F.aggregate("sources", begin, draw, lambda state: state["left"]))
        part = lambda side: F.zip_with("sources", "left", lambda s, n: F.struct(
            s["last"].alias("last"), s["source"].alias("source"), (n if side == 0 else s["quota"] - n).alias("quota")))
        tree = drawn.select(F.explode(F.array(*(F.struct((F.col("shard") * 2 + side).alias("shard"), part(side).alias("sources"))
                                                for side in (0, 1)))).alias("node")).select("node.*")
    dealt = tree.select("shard", F.explode("sources").alias("s")).select("s.source", "shard", F.col("s.quota").alias("blocks"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0)))


def count_words(text: str) -> Column:
    """Number of runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
             weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = SHARDS) -> DataFrame:
    """Decide for every source and block which shards take it: source, block, source_size, target, shards.

    ``shards`` lists one shard for each time the block is taken.  Equal inputs give equal plans.
    """
    blocks = staged(docs.groupBy(F.col(source).alias("source"), block_of(doc_id).alias("block"))
                    .agg(F.sum(size).alias("words")), "blocks")
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("n_blocks"))
    targets = source_targets(sizes.drop("n_blocks"), weights, max_repeats).withColumnRenamed("source", "_source").drop("source_size")
    planned = sizes.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    planned = planned.withColumn("passes", passes)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    in_order = Window.partitionBy("source").orderBy("block")
    own = blocks.withColumnRenamed("source", "_source").join(planned, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    own = (own.withColumn("rank", F.row_number().over(in_order) - 1)
           .withColumn("extra", (F.sum("words").over(in_order) - F.col("words") / 2 <= rest).cast("int")))
    own = staged(own, "block-plan")
    quotas = own.groupBy("source").agg(F.sum(F.col("passes") + F.col("extra")).alias("quota"))
    runs = split_quotas(quotas, shards).filter("blocks > 0").groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("first", "shard"))).alias("runs"))
    runs = runs.withColumnRenamed("source", "_source")
    unit = lambda turn: turn * F.col("n_blocks") + F.col("rank")
    turns = F.filter(F.sequence(F.lit(0).cast("long"), F.col("passes")), lambda t: t < F.col("passes") + F.col("extra"))
    taken = F.transform(turns, lambda t: F.element_at(F.filter("runs", lambda r: r["first"] <= unit(t)), -1)["shard"])
    return own.join(runs, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "block", "source_size", "target",
        F.coalesce(taken, F.array().cast("array<int>")).alias("shards"))


def block_of(doc_id: str) -> Column:
    """The block of its source that a document belongs to."""
    return F.floor(_uniform(F.col(doc_id)) * BLOCKS).cast("int")


def with_plan(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add the plan's ``source_size``, ``target`` and ``shards`` to every document."""
    plan = staged(plan, "mix").withColumnsRenamed({"source": "_source", "block": "_block"})
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan
    return docs.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (block_of(doc_id) == F.col("_block"))).drop("_source", "_block")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed documents with their own columns: repeated or left out as the targets ask, shuffled by shard."""
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(text).alias("size"))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
    mixed = with_plan(own, plan_mix(sized, **options)).select("own", "doc_id", F.posexplode("shards").alias("turn", "shard"))
    order = ("shard", F.xxhash64(F.lit(SEED), "doc_id", "turn"))
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("own.*")
