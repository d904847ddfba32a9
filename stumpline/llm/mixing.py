"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents are shuffled, and
each gets a virtual finish time: the words of its source up to and including
it, divided by the source's target. Playing all documents in the order of
their finish times serves every source in proportion to its target at any
point; the mix ends when the total budget is used. A source whose target
exceeds its size is played again from the start, each document up to
``max_repeats`` times.

No source is ever gathered in one task: documents fall into buckets by their
shuffle key, and sums over buckets stand in for everything before them.

Defined results: a NULL or empty text has size 0 and is taken when its turn
comes, at no cost. Documents without source form a source of their own. Equal
rows are interchangeable: how often they are taken together is the same in
each run. Other columns go along unchanged, whatever their names. An empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_table
from .common import free_name, read_table

MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)
BUCKET_ROWS = 256
MAX_BUCKETS = 1 << 16
TIME_STEPS = 1 << 14
SEED = 20240229

_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shuffle_key() -> Column:
    """A fixed pseudo-random place for each document, the same in every run."""
    return F.xxhash64(F.lit(SEED), "doc_id", "source", "text")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``sources`` with ``lane`` (place by name, NULL last) and a ``weight`` from the cycle."""
    # One row per source reaches this window, however many documents there are.
    lane = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("lane", lane).withColumn(
        "weight", F.get(weights, F.pmod("lane", F.lit(len(cycle)))))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` with ``target``: shares of all words by weight, capped per source.

    A source takes at most ``max_repeats`` times its size; what it leaves is
    shared by weight among the others until none is above its cap. Ordered by
    cap per weight, the capped sources come first, so sums over that order
    give the level at which the rest share.
    """
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), "lane")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(cap).over(order.rowsBetween(*_BEFORE)), F.lit(0.0)))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / weights)
    fits = F.col("level") * F.col("weight") <= cap
    level = F.min(F.when(fits, F.struct(cap / F.col("weight"), "lane", "level"))).over(everything)
    return levels.withColumn("level", level["level"]).withColumn(
        "target", F.least(cap, F.col("level") * F.col("weight"))).drop("level")


def fair_queue(documents: DataFrame, max_repeats: int = MAX_REPEATS,
               cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """One row per document with its finish times and how many of them the mix takes.

    Columns: doc_id, source, key, size, source_size, target, finish (of its
    first turn), round (what each further turn adds) and copies.
    """
    sized = work_table(documents.select("doc_id", "source", shuffle_key().alias("key"),
                                        word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    targets = work_table(source_targets(cycled_weights(sources, cycle), max_repeats), "targets")
    budget, most = targets.agg(F.sum("source_size"), F.max("documents")).first()
    buckets = min(MAX_BUCKETS, (most or 0) // BUCKET_ROWS + 1)
    # The key is uniform, so equal ranges of it hold about equally many documents.
    bucket = F.floor((F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))) * buckets)
    laned = (sized.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")))
             .select("doc_id", "source", "key", "size", "lane", "source_size", "target",
                     bucket.cast("int").alias("bucket")))
    by_bucket = laned.groupBy("lane", "bucket").agg(F.sum("size").alias("words"))
    earlier = by_bucket.select("lane", "bucket", F.coalesce(F.sum("words").over(
        Window.partitionBy("lane").orderBy("bucket").rowsBetween(*_BEFORE)), F.lit(0))
        .alias("before"))
    unsigned = F.shiftrightunsigned("key", 1)
    within = (Window.partitionBy("lane", "bucket").orderBy(unsigned, "key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_target = lambda words: F.when(F.col("target") > 0, words / F.col("target")).otherwise(0.0)
    queued = work_table(
        laned.join(earlier, ["lane", "bucket"])
        .withColumn("finish", per_target(F.col("before") + F.sum("size").over(within)))
        .withColumn("round", per_target(F.col("source_size")))
        .drop("lane", "bucket", "before"), "queue")
    last = last_finish(queued, budget or 0, max_repeats)
    turns = F.when(F.col("round") > 0, F.floor((F.lit(last) - F.col("finish")) / F.col("round")) + 1
                   ).otherwise(1)
    return queued.withColumn("copies", F.greatest(F.least(turns, F.lit(max_repeats)), F.lit(0))
                             .cast("int"))


def _turns(queued: DataFrame, max_repeats: int) -> DataFrame:
    """Every turn that a document could get, with its own finish time."""
    turn = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    return (queued.where("size > 0").select("size", "finish", "round", turn.alias("turn"))
            .select("size", (F.col("finish") + F.col("turn") * F.col("round")).alias("finish")))


def last_finish(queued: DataFrame, budget: int, max_repeats: int) -> float:
    """The finish time at which the words played reach the budget.

    Sums over steps of the virtual time find the step in which that happens;
    only the turns of that one step are put in full order. Time 1 is when
    every source has had its target, so the end lies close to it.
    """
    turns = _turns(queued, max_repeats)
    step = F.floor(F.least("finish", F.lit(2.0)) * TIME_STEPS)
    sums = turns.groupBy(step.alias("step")).agg(F.sum("size").alias("words"))
    played = sums.select("step", "words", F.sum("words").over(
        Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)).alias("played"))
    full = played.where(F.col("played") > budget).orderBy("step").first()
    if full is None:
        return float("inf")
    inside = turns.where(step == full["step"]).groupBy("finish").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0))
    ended = (inside.select("finish", (so_far + (full["played"] - full["words"])).alias("played"))
             .where(F.col("played") <= budget).agg(F.max("finish")).first()[0])
    return ended if ended is not None else full["step"] / TIME_STEPS


def mix(documents: DataFrame, max_repeats: int = MAX_REPEATS,
        cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """The mixed documents in playing order, repeated where the mix takes them again."""
    queue = fair_queue(documents, max_repeats, cycle).where("copies > 0")
    # Equal rows share key and id; they are taken alike.
    chosen = queue.groupBy("key", F.col("doc_id").alias("id")).agg(
        F.min("finish").alias("finish"), F.max("round").alias("round"),
        F.max("copies").alias("copies"))
    own, place = free_name(documents, "_own"), free_name(documents, "_place")
    keyed = documents.withColumn(own, shuffle_key())
    # One finish time for each turn that the mix takes.
    places = F.transform(F.sequence(F.lit(0), chosen["copies"] - 1),
                         lambda turn: chosen["finish"] + turn * chosen["round"])
    taken = (keyed.join(chosen, (keyed[own] == chosen["key"])
                        & keyed["doc_id"].eqNullSafe(chosen["id"]))
             .select(*[keyed[c] for c in keyed.columns], F.explode(places).alias(place)))
    return (taken.repartitionByRange(place, own).sortWithinPartitions(place, own)
            .drop(place, own))


def run_fair_mix(spark: SparkSession, base: str) -> DataFrame:
    queue = fair_queue(read_table(spark, base, "documents"))
    return queue.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish")
