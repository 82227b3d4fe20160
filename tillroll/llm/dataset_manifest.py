"""A hash tree over a table's rows that proves what a dataset holds and finds changed rows.

Every group of rows (a source, say) has its own tree, and a tree over the groups'
roots gives one digest for the whole dataset. Trees are persistent: a changed leaf
makes a new version of its tree that copies only the nodes above the leaf and
shares all others, so checking a billion changed rows needs no billion trees.

Trees are built in aligned blocks of ``FAN ** LEVELS`` nodes. A task holds one
block; the blocks' top nodes are the next round's leaves. On the way back every
block is handed the siblings above it, so its tasks can finish both the proofs and
the versions that began in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

#: Nodes that share a parent.
FAN = 3
#: Levels in one block: a task holds 3 ** 5 = 243 leaves at a time.
LEVELS = 5

_PATH = "array<struct<left: string, right: string>>"
_PROOFS = "id long, leaf string, subroot string, root string, proof string, folded string, copied int"


def digest(value: str) -> str:
    return sha256(value.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: for each column ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_levels(leaves: list[str], height: int) -> list[list[str]]:
    """All nodes of a block, ``height`` levels above its leaves; a last run may be short."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest("".join(below[k : k + FAN])) for k in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """For each level below the top, the nodes left and right of a leaf's ancestor in its run."""
    path = []
    for level in levels[:-1]:
        first = place - place % FAN
        path.append(("".join(level[first:place]), "".join(level[place + 1 : first + FAN])))
        place //= FAN
    return path


def new_version(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a tree's version with another leaf copies, the leaf first and the new root last."""
    nodes = [leaf]
    for left, right in path:
        nodes.append(digest(left + nodes[-1] + right))
    return nodes


def _saved(table: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, a row's position from 0 in its ``tree``; one large tree spreads over many tasks."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = _saved(ranged.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("row", 33)
    runs = rows.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("tree").alias("of"), "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task"))).select(
        *rows.drop("row").columns, (F.col("row") + F.col("shift")).alias("place"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes (tree, place, node, ...) gathered into aligned blocks, with the number of levels above each block's nodes."""
    rest = [c for c in nodes.columns if c not in ("tree", "place")]
    size = FAN**levels
    heights = nodes.groupBy("tree").agg(F.max("place").alias("last")).select(F.col("tree").alias("of"), "last")
    block = F.floor(F.col("place") / size)
    gathered = nodes.groupBy("tree", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", *rest))).alias("nodes"))
    # Levels until one node is left, or the whole block's if the tree goes on above it.
    needed = F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.lit(0), lambda n, k: n + (F.col("last") >= F.pow(F.lit(FAN), k - 1)).cast("int"))
    return gathered.join(heights, F.col("tree").eqNullSafe(F.col("of"))).select("tree", "block", "nodes", needed.alias("height"))


def _tops(blocks: DataFrame) -> DataFrame:
    """The top node of every block, as a node of the round above."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [tree_levels(nodes, height)[-1][0] for nodes, height in zip(batch["found"].to_pylist(), batch["height"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(tops, pa.string())], ["tree", "place", "node"])

    return blocks.select("tree", "block", F.col("nodes.node").alias("found"), "height").mapInArrow(hashed, "tree string, place long, node string")


def _paths(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """Top node and siblings up to it of every node in blocks, whose own tops have the paths ``above``."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = tree_levels(row["found"], row["height"])
                upper = [(x["left"], x["right"]) for x in row["path"] or []]
                own = [siblings(levels, k) + upper for k in range(len(row["found"]))]
                path = [[{"left": a, "right": b} for a, b in p] for p in own]
                n, top = len(own), row["top"] or levels[-1][0]
                yield pa.RecordBatch.from_pydict(
                    {"tree": [row["tree"]] * n, "place": row["places"], "path": path, "top": [top] * n},
                    pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))), ("top", pa.string())]))

    rows = blocks.select("tree", "block", F.col("nodes.node").alias("found"), F.col("nodes.place").alias("places"), "height")
    return _under(rows, above).mapInArrow(climb, f"tree string, place long, path {_PATH}, top string")


def _under(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    if above is None:
        return blocks.select("*", F.lit(None).cast(_PATH).alias("path"), F.lit(None).cast("string").alias("top"))
    above = above.select(F.col("tree").alias("of"), "place", "path", "top")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("place"))).drop("of", "place")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The blocks of every round, until each tree has a single one."""
    rounds = [_saved(_blocks(nodes, levels), "tree-blocks")]
    while not rounds[-1].where("block > 0").isEmpty():
        rounds.append(_saved(_blocks(_tops(rounds[-1]), levels), "tree-blocks"))
    return rounds


def _above(rounds: list[DataFrame]) -> DataFrame | None:
    """Paths from the top of every first-round block to its tree's root; none if no tree has a second round."""
    paths = None
    for blocks in reversed(rounds[1:]):
        paths = _paths(blocks, paths)
    return paths


def prove_rows(rows: DataFrame, *, levels: int = LEVELS) -> DataFrame:
    """Proves every row's place in the dataset and checks what it holds now.

    ``rows`` has ``tree`` (string, the group), ``id`` (long, the order in it),
    ``leaf`` (the row's digest when the manifest was made) and ``now`` (its digest
    now). Returns for each row ``id``, ``leaf``, ``subroot`` (its group's root),
    ``root``, ``proof`` (digest of all siblings from the leaf to the root),
    ``folded`` (root of the version with the leaf ``now``) and ``copied`` (nodes
    that version doesn't share with the original; 0 for an unchanged row).

    Groups and ids ascend, null first; rows with equal ids are ordered by digest,
    so repeated rows are leaves of their own. An empty table gives no rows.
    """
    leaves = _placed(_saved(rows.select("tree", "id", "leaf", "now"), "leaves"), ["id", "leaf", "now"])
    rounds = _rounds(leaves.select("tree", "place", F.col("leaf").alias("node"), "id", "now"), levels)
    inner = _above(rounds)
    inner = None if inner is None else _saved(inner, "tree-paths")

    # Each tree ends in one node: the trees' roots are the leaves of the tree over them.
    roots = _tops(rounds[-1])
    groups = _placed(_saved(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node")), "group-roots"), ["name"])
    outer = _rounds(groups.select("tree", "place", "node", "name"), levels)
    upper = _paths(outer[0], _above(outer))
    upper = _saved(groups.join(upper, ["tree", "place"]).select(F.col("name").alias("group"), F.col("node").alias("subroot"), F.col("path").alias("upper"), F.col("top").alias("root")), "group-paths")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                nodes = row["nodes"]
                levels = tree_levels([x["node"] for x in nodes], row["height"])
                above = [(x["left"], x["right"]) for x in (row["path"] or []) + row["upper"]]
                found = []
                for k, x in enumerate(nodes):
                    path = siblings(levels, k) + above
                    version = new_version(x["now"], path)
                    found.append((x["id"], x["node"], row["subroot"], row["root"], digest("".join(a + b for a, b in path)), version[-1],
                                  len(version) if x["now"] != x["node"] else 0))
                types = [pa.int64(), *[pa.string()] * 5, pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], [f.split()[0] for f in _PROOFS.split(", ")])

    return (_under(rounds[0], inner).join(upper, F.col("tree").eqNullSafe(F.col("group")))
            .select("nodes", "height", "path", "upper", "subroot", "root").mapInArrow(prove, _PROOFS))
