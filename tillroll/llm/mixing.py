"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words. Copies that all its documents need
are handed out first; for the rest, documents are ranked by random odds divided
by inclusion odds and taken from the top, passing over those that are longer than
the words left, until no further one fits. The ranking
depends on the document alone, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_stats import count_words
from tillroll.session import shared_dir

#: Ranks are summed in this many bins for each power of two before single documents are looked at.
BINS_PER_OCTAVE = 256
#: Up to this many sources, a row of some hundred bytes for each is sent to every executor; beyond, Spark joins by key.
BROADCAST_SOURCES = 100_000
#: Stretches of ranks from which a source takes the documents of at most ``most`` words.
RUNS = "array<struct<above:double,cut:double,most:double>>"


def source_key(source: Column) -> Column:
    """A text that tells sources apart and is never null: "" stands for a missing source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def pareto_rank(doc_id: Column, odds: Column, seed: int) -> Column:
    """Random odds over inclusion odds: documents with the lowest ranks are taken first."""
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return u / (1 - u) / odds


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of ``key`` and ``source_size``.

    Sources weigh ``weights`` in turn, in code-point order with a missing source
    last, and split ``share`` times all words; a target stops at ``most`` times its
    source's size and the excess goes to the others by weight. ``share`` must be
    below ``most``. There is one row per source, so one task orders them.
    """
    if not share < most:
        raise ValueError("share must be below most, or the words can't be placed")
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
    # From the source that fills up first: the level at which the words left over fill the sources left over.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.coalesce(F.sum(most * F.col("source_size")).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    leveled = weighed.withColumn("level", (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(rest))
    free = leveled.withColumn("open", F.when(F.col("level") * F.col("weight") < most * F.col("source_size"), F.col("level")))
    level = F.first("open", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (free.withColumn("target", F.least(most * F.col("source_size"), F.coalesce(level * F.col("weight"), F.lit(0.0))))
            .select("key", "source_size", "target"))


def _cut(ranked: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """For each of the n keys of ``wanted`` (key, words), the lowest ``rank`` whose ``size`` goes beyond ``words``, and the words left before it.

    Without such a rank, all documents fit and ``cut`` is infinite. No source is
    sorted as a whole: sizes are summed by bins of rank, and only the bin in which
    the words run out is looked at document by document.
    """
    binned = ranked.withColumn("bin", F.floor(BINS_PER_OCTAVE * F.log2("rank")))
    sums = binned.groupBy("key", "bin").agg(F.sum("size").alias("in_bin"))
    reached = F.sum("in_bin").over(Window.partitionBy("key").orderBy("bin"))
    summed = sums.withColumns({"before": reached - F.col("in_bin"), "all": F.sum("in_bin").over(Window.partitionBy("key"))}).join(wanted, "key")
    last = summed.where("before <= words and words < before + in_bin").select("key", "bin", "before", "words")
    inside = binned.join(_few(last, n), ["key", "bin"]).withColumn(
        "reached", F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("rank")))
    fits = F.col("reached") <= F.col("words")
    cut = (inside.groupBy("key", "words", "before").agg(F.min(F.when(~fits, F.col("rank"))).alias("cut"), F.max(F.when(fits, F.col("reached"))).alias("took"))
           .select("key", "cut", (F.col("words") - F.coalesce("took", "before")).alias("left")))
    return cut.union(summed.where("all <= words").groupBy("key").agg(F.lit(float("inf")), F.first(F.col("words") - F.col("all"))))


def _few(sources: DataFrame, n: int) -> DataFrame:
    return F.broadcast(sources) if n <= BROADCAST_SOURCES else sources


@dataclass
class Mix:
    """What a mix takes: ``sized`` has a row per document, ``sources`` one for each of ``n_sources`` sources."""

    n_sources: int
    sized: DataFrame
    sources: DataFrame
    seed: int

    def copies(self) -> Column:
        """Copies of a document joined with its row of ``sources``."""
        rank, size = F.col("rank"), F.col("size")
        extra = F.exists("runs", lambda run: (rank > run["above"]) & (rank < run["cut"]) & (size <= run["most"]))
        return (F.col("whole") + F.when((F.col("size") > 0) & extra, 1).otherwise(0)).cast("int")

    def report(self) -> DataFrame:
        """One row per document: doc_id, size, source_size, target, taken and copies."""
        return (self.sized.join(_few(self.sources, self.n_sources), "key").withColumn("copies", self.copies())
                .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    # A long document gives more words for one seam, so its odds of a further copy are higher.
    odds = F.sqrt(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)))
    return documents.withColumns({"key": source_key(F.col("source")), "rank": pareto_rank(F.col("doc_id"), odds, seed), "size": count_words("text")})


def plan_mix(documents: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 11) -> Mix:
    """Decides how often each document is taken.

    ``size`` is a document's number of words. A source takes its target's whole
    multiples of every document, then ranked documents for the rest; what one of them
    would overshoot is filled by smaller ones further down, until none fits. No
    document is taken more than ``ceil(most)`` times. Null and blank texts have
    size 0 and are not taken beyond whole copies; rows with equal doc_id and text
    are taken alike; a null source is a source of its own; an empty table gives an
    empty mix.
    """
    shared_dir(documents.sparkSession)
    sized = _sized(documents.select("doc_id", "source", "text"), seed).select("doc_id", "key", "rank", "size").checkpoint()
    targets = source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = targets.withColumns({"whole": whole, "above": F.lit(0.0), "runs": F.array().cast(RUNS)})
    sources = sources.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    n = sources.count()
    while True:
        # Each round ends a source's run at the first document that is too long; only what lies beyond and fits stays open.
        open_ = sized.join(_few(sources.select("key", "above", "left"), n), "key").where("size > 0 and size <= left and rank > above")
        found = _cut(open_.select("key", "rank", "size"), sources.select("key", F.col("left").alias("words")), n).withColumnRenamed("left", "still").checkpoint()
        if found.isEmpty():
            return Mix(n, sized, sources, seed)
        run = F.array(F.struct("above", "cut", F.col("left").alias("most")))
        sources = (sources.join(found, "key", "left")
                   .withColumn("runs", F.when(F.col("cut").isNull(), F.col("runs")).otherwise(F.concat("runs", run)))
                   .withColumns({"above": F.coalesce("cut", F.lit(float("inf"))), "left": F.coalesce("still", "left")}).drop("cut", "still").checkpoint())


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """The documents themselves, each as many times as the mix takes it, with their own columns."""
    names = {name: f"_document_{k}" for k, name in enumerate(documents.columns)}
    own = documents.select(*(F.col(f"`{name}`").alias(kept) for name, kept in names.items()),
                           *(F.col(name).alias(name) for name in ("doc_id", "source", "text")))
    sized = _sized(own, mix.seed)
    copied = sized.join(_few(mix.sources, mix.n_sources), "key").withColumn("copies", mix.copies()).where("copies > 0")
    return (copied.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*(F.col(kept).alias(name) for name, kept in names.items())))
