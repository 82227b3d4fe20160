"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

#: Links for each task, and the fewest tasks: many small steps over few links would leave mostly empty files.
LINKS_PER_TASK, LEAST_TASKS = 100_000, 8


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    """Links every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").coalesce(tasks).distinct().coalesce(tasks)


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    smaller = links.join(least, "b").where("a != least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return smaller.union(least.select(F.col("least").alias("a"), "b")).coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame, rounds: int = 40) -> DataFrame:
    """Smallest reachable node (``component``) of every node in ``links`` (a, b), both long.

    Links may repeat, run either way or join a node to itself; a null end is no
    link. Each round moves every node next to the smallest node it can see, until
    only stars are left. A well-linked group takes a few rounds, a chain about the
    logarithm of its length. Links are checkpointed each round and never leave the
    executors.
    """
    shared_dir(links.sparkSession)
    nodes = links.where("a is not null and b is not null")
    current = nodes.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    state = None
    for _ in range(rounds):
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        tasks = max(LEAST_TASKS, found[0] // LINKS_PER_TASK)
        current = _small_star(_large_star(current.coalesce(tasks), tasks), tasks).checkpoint()
    else:
        raise RuntimeError(f"links are still joining after {rounds} rounds")
    return (current.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .union(current.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct())
