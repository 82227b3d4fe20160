"""Near duplicates: an exact Jaccard join over word shingles with prefix filters under several orders.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. If it does, the sets share a token among the first
few of each set under *any* order of all tokens, so a pair is compared only if it
shares a prefix token under every one of several orders. The steps:

1. Shingle hashes go to buckets by hash, where the documents that share each one
   are counted. Most shingles of a collection stand in one document; only shared
   ones come back. A document with too few shared shingles has no partner.
2. Documents with equal sets become one class.
3. Documents are compared with a few hubs among those that share their prefix
   tokens, which joins most near copies at a cost in proportion to their number.
4. Where many documents share a prefix token, they form a crowd around what most of
   them hold. Documents close to it link to the closest one; any other link needs
   two documents that depart from it in the same way, and those are few.
5. Pairs that still lie in different groups, and not in one crowd, are found under
   every order, intersected, and compared. So no link between groups is lost, and
   pairs within a group aren't listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.packed import FOLDED, Texts, all_planes, buckets, from_planes, give_back, giving_back, mix, per_text, pieces, to_planes, windows
from tillroll.session import new_work_dir

WIDTH = 5
#: Bytes of text whose shingles one bucket should hold, about five million of them.
BUCKET_BYTES = 24 << 20
#: Token orders: each sorts by how many documents hold a token, and breaks ties its own way.
ORDERS = 3
#: Different sets that share a prefix token beyond which they form a crowd: their pairs grow with the square.
CROWD = 300

SETS = ", ".join(["doc_id long", "n_shingles long", "tokens array<long>", *(f"prefix{k} array<long>" for k in range(1, ORDERS))])


def shingles(texts: Texts) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; one of fewer than five words is its whole sequence."""
    words, rows, _ = texts.spans(FOLDED)
    runs, run_rows = windows(words, rows, WIDTH)
    counts = np.bincount(rows, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    found = [np.unique(own) for own in per_text(runs, run_rows, len(texts))]
    first = np.searchsorted(rows, short)
    for row, begin in zip(short.tolist(), first.tolist()):
        own = words[begin : begin + counts[row]]
        found[row] = windows(own, np.zeros(len(own), np.int64), len(own))[0] + np.uint64(len(own))
    return found


def shared_shingles(documents: DataFrame, percent: int) -> DataFrame:
    """Every document's number of shingles and, if it can have a partner, the tokens it shares (``SETS``).

    ``tokens`` are numbers for the shingles found in two documents or more, in the
    first order, or null if there are too few of them for a partner; ``prefix1``...
    are those of its prefix under the other orders.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // BUCKET_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each bucket, the hashes of a run of texts, each with its text's number, and the texts' ids."""
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            for row, texts in pieces(batch["text"], 8 << 20):
                for part, own, sets in _parts(texts, ids[row : row + len(texts)]):
                    sizes = np.array([len(x) for x in sets], np.uint32)
                    hashes = np.concatenate(sets)
                    number = np.repeat(np.arange(len(own), dtype=np.uint16), sizes)
                    home, bucket = buckets(mix(own.view(np.uint64)), n), buckets(hashes, n)
                    order = np.argsort(hashes)  # buckets are ranges of hashes
                    cuts = np.searchsorted(bucket[order], np.arange(n + 1))
                    hashes, number = hashes[order], number[order]
                    for k in range(n):
                        mine = home == k
                        if cuts[k] < cuts[k + 1] or mine.any():
                            a, b = cuts[k], cuts[k + 1]
                            yield pa.RecordBatch.from_pydict({"bucket": [k], "ids": [to_planes(own)], "hashes": [to_planes(np.diff(hashes[a:b], prepend=np.uint64(0)))], "number": [to_planes(number[a:b])],
                                                              "home_ids": [to_planes(own[mine])], "home_sizes": [to_planes(sizes[mine])]})
            give_back()

    def runs(differences: pa.Scalar) -> np.ndarray:
        return np.cumsum(from_planes(differences, "u8"), dtype=np.uint64)

    def among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Which hashes are among the wanted ones; both ascend."""
        if not len(wanted):
            return np.zeros(len(hashes), bool)
        return wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes

    def share(rows: pa.Table) -> pa.Table:
        """Keeps the hashes that two documents or more have, and deals them out by document."""
        # Most hashes stand in one document. Only hashes are sorted to find the others, and documents are looked up for those alone.
        hashes = np.empty(sum(len(x.as_py()) for x in rows["hashes"]) // 8, np.uint64)
        end = 0
        for x in rows["hashes"]:
            own = runs(x)
            hashes[end : end + len(own)] = own
            end += len(own)
        hashes.sort()
        twice = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        del hashes
        found = [(own[held], from_planes(i, "i8")[from_planes(k, "u2")[held]]) for x, i, k in zip(rows["hashes"], rows["ids"], rows["number"]) for own in [runs(x)] for held in [among(own, twice)]]
        hashes, doc = np.concatenate([h for h, _ in found]), np.concatenate([d for _, d in found])
        del found
        order = np.argsort(hashes)
        hashes, doc = hashes[order], doc[order]
        del order
        begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
        count = np.diff(np.append(begins, len(hashes)))
        held = np.repeat(count, count).astype(np.uint32)
        # Shared hashes are numbered; numbers are shorter than hashes and never collide.
        token = np.repeat(np.arange(len(count)) * n + rows["bucket"][0].as_py(), count)
        home, sizes = all_planes(rows["home_ids"], "i8"), all_planes(rows["home_sizes"], "u4")
        to, home_to = buckets(mix(doc.view(np.uint64)), n), buckets(mix(home.view(np.uint64)), n)
        order, home_order = np.argsort(to, kind="stable"), np.argsort(home_to, kind="stable")
        cuts, home_cuts = np.searchsorted(to[order], np.arange(n + 1)), np.searchsorted(home_to[home_order], np.arange(n + 1))
        found = [(k, to_planes(doc[o]), to_planes(token[o]), to_planes(held[o]), to_planes(home[h]), to_planes(sizes[h])) for k in range(n)
                 for o, h in [(order[cuts[k] : cuts[k + 1]], home_order[home_cuts[k] : home_cuts[k + 1]])] if len(o) or len(h)]
        columns = list(zip(*found)) or [()] * 6
        return pa.table([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["part", "doc", "token", "held", "home_ids", "home_sizes"])

    def gather(rows: pa.Table) -> pa.Table:
        """Puts each document's shared hashes together and picks its prefixes."""
        home, sizes = all_planes(rows["home_ids"], "i8"), all_planes(rows["home_sizes"], "u4").astype(np.int64)
        home, first = np.unique(home, return_index=True)
        sizes = sizes[first]
        doc, token, held = all_planes(rows["doc"], "i8"), all_planes(rows["token"], "i8"), all_planes(rows["held"], "u4")
        order = np.lexsort((token, doc))
        doc, token, held = doc[order], token[order], held[order]
        once = np.concatenate([[True], (doc[1:] != doc[:-1]) | (token[1:] != token[:-1])])[: len(doc)]
        doc, token, held = doc[once], token[once], held[once]
        begin, end = np.searchsorted(doc, home), np.searchsorted(doc, home, side="right")
        columns: list[list] = [[None] * len(home) for _ in range(ORDERS)]
        least = -(-percent * sizes // 100)
        for k in np.flatnonzero((sizes > 0) & (end - begin >= least)).tolist():
            own, count = token[begin[k] : end[k]], held[begin[k] : end[k]]
            for o in range(ORDERS):
                in_order = own[np.lexsort((mix(own.view(np.uint64) + np.uint64(o)), count))]
                # Tokens that no other document has lead every order, and take their places in the prefix.
                columns[o][k] = in_order[: len(own) - least[k] + 1] if o else in_order
        lists = pa.list_(pa.int64())
        return pa.table([pa.array(home), pa.array(sizes), *(pa.array(c, lists) for c in columns)], names=[f.split()[0] for f in SETS.split(", ")])

    dealt = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        deal, "bucket long, ids binary, hashes binary, number binary, home_ids binary, home_sizes binary")
    shared = dealt.groupBy("bucket").applyInArrow(giving_back(share), "part int, doc binary, token binary, held binary, home_ids binary, home_sizes binary")
    return shared.groupBy("part").applyInArrow(giving_back(gather), SETS)


def _parts(texts: Texts, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Runs of at most 65,536 texts, so that a text's number fits two bytes; hashing works on smaller pieces."""
    sets: list[np.ndarray] = []
    step = 256
    for k in range(0, len(texts), step):
        offsets = texts.offsets[k : k + step + 1]
        sets += shingles(Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]))
    for k in range(0, len(ids), 1 << 16):
        yield k, ids[k : k + (1 << 16)], sets[k : k + (1 << 16)]


def _similar(percent: int) -> Column:
    common = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    return 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Pairs are saved first: Spark then knows their size, and if they are few it moves
    them to the sets instead of all sets to them.
    """
    pairs = _saved(pairs, "pairs")
    for x in "ab":
        own = classes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}"))
        needed = own.join(pairs.select(x), x, "left_semi")
        joined = pairs.join(needed, x) if x == "a" else joined.join(needed, x)
    return joined.where(_similar(percent)).select("a", "b")


def _prefixes(classes: DataFrame, percent: int) -> DataFrame:
    """Each document's prefix under every order, without tokens that no other prefix of the order holds.

    Most tokens are shared by copies alone, of which only one is compared. Documents
    that are left without a token have no partner and no row.
    """
    # The first order is that of tokens; its prefix isn't kept apart.
    first = F.slice("tokens", 1, F.col("n_shared") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1)
    held = reduce(DataFrame.union, (classes.select("doc_id", F.lit(k).alias("rank"), F.posexplode(f"prefix{k}" if k else first).alias("place", "token")) for k in range(ORDERS)))
    return _with_tokens(classes, held, F.count("*") > 1)


def _open_prefixes(prefixes: DataFrame, blocks: DataFrame) -> DataFrame:
    """The prefixes without tokens that only one block holds: no pair within a block is looked for."""
    orders = F.posexplode(F.array(*(f"prefix{k}" for k in range(ORDERS)))).alias("rank", "prefix")
    held = prefixes.join(blocks, "doc_id").select("doc_id", "block", orders).select("doc_id", "block", "rank", F.inline("prefix"))
    return _with_tokens(prefixes, held, F.min("block") < F.max("block"))


def _with_tokens(documents: DataFrame, held: DataFrame, wanted: Column) -> DataFrame:
    """Documents with those of their tokens (``held``: doc_id, rank, place, token) whose holders meet a condition."""
    tokens = _saved(held.groupBy("rank", "token").agg(wanted.alias("wanted")).where("wanted").select("rank", "token"), "common-shingles")
    own = held.join(tokens, ["rank", "token"], "left_semi").groupBy("doc_id").agg(
        *(F.collect_list(F.when(F.col("rank") == k, F.struct("place", "token"))).alias(f"prefix{k}") for k in range(ORDERS)))
    return _saved(documents.select("doc_id", "n_shingles", "n_shared").join(own, "doc_id"), "shingle-prefixes")


def _posted(prefixes: DataFrame, order: int, *more: str) -> DataFrame:
    """A row for each prefix token of a document under an order."""
    return prefixes.select("doc_id", "n_shingles", "n_shared", *more, F.inline(f"prefix{order}"))


def _hub_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents with a hub of one of their prefix tokens.

    A token's hub is the document with the lowest hash among those that hold it,
    another one for each order.
    """
    found = []
    for k in range(ORDERS):
        held = _posted(prefixes, k).select("token", "doc_id", "n_shingles")
        hub = held.groupBy("token").agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id", "n_shingles")).alias("hub"))
        found.append(held.join(hub, "token").where((F.col("doc_id") != F.col("hub.doc_id")) & _sizes_allow(F.col("n_shingles"), F.col("hub.n_shingles"), percent))
                     .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")))
    return reduce(DataFrame.union, found).distinct()


def _blocks(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document's group (``component``), and the crowd or else the group it is in (``block``, ``crowded``).

    A crowd is named after the group that most holders of a common token are in. All
    documents of a block are in one group, or the block is a crowd.
    """
    grouped = prefixes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    held = _posted(grouped, 0, "component").select("doc_id", "component", "token")
    around = held.groupBy("token", "component").agg(F.count("*").alias("n")).groupBy("token").agg(F.sum("n").alias("holders"), F.max(F.struct("n", "component"))["component"].alias("near"))
    # The rarest of its common tokens says most about a document.
    near = held.join(around.where(F.col("holders") > CROWD), "token").groupBy("doc_id").agg(F.min(F.struct("holders", "near"))["near"].alias("near")).checkpoint()
    crowds = near.select(F.col("near").alias("block"), F.lit(True).alias("crowded")).distinct()
    named = grouped.join(near, "doc_id", "left").select("doc_id", "component", F.coalesce("near", "component").alias("block"))
    return _saved(named.join(crowds, "block", "left").select("doc_id", "component", "block", F.coalesce("crowded", F.lit(False)).alias("crowded")), "document-blocks")


def _crowd_links(classes: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all documents of each crowd that are linked within it.

    Sets are told by what sets them apart from the crowd's centre, the tokens that most
    of it hold. Two sets differ by what sets each apart, less twice what both have in
    common of that. So documents link if their weights add up to no more than
    ``2 * (100 + percent)`` for each common difference. Without any, a document links to
    the lightest one if it links at all; other links show in a common difference.
    """
    each = 2 * (100 + percent)
    own = classes.join(crowded, "doc_id")
    sizes = crowded.groupBy("block").agg(F.count("*").alias("size"))
    common = own.select("block", F.explode("tokens").alias("token")).groupBy("block", "token").agg(F.count("*").alias("n")).join(sizes, "block").where("2 * n > size")
    centres = _saved(common.groupBy("block").agg(F.collect_list("token").alias("centre")), "crowd-centres")
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    # Tokens count from 0, so those that a set lacks can be told by a negative number.
    apart = F.concat(F.array_except("tokens", centre), F.transform(F.array_except(centre, "tokens"), lambda x: -1 - x))
    weight = (100 + percent) * (F.col("n_shingles") - F.col("n_shared") + F.size("apart")) - (100 - percent) * F.col("n_shingles")
    told = _saved(own.join(centres, "block", "left").withColumn("apart", apart).select("doc_id", "block", "component", weight.alias("weight"), "apart"), "crowd-differences")

    lightest = told.groupBy("block").agg(F.min(F.struct("weight", "doc_id", "component")).alias("lightest"))
    light = F.col("weight") + F.col("lightest.weight") <= 0
    told = told.join(lightest, "block").withColumn("light", light)
    sure = told.where("light and doc_id != lightest.doc_id").select(F.col("doc_id").alias("a"), F.col("lightest.doc_id").alias("b"))

    # Light documents are in one group now, so one of a pair isn't light; that bounds what a pair must have in common.
    least = F.greatest(F.lit(1), F.ceil((F.col("weight") + F.when(F.col("light"), -F.col("lightest.weight")).otherwise(F.col("lightest.weight"))) / each)).cast("int")
    group = F.when(F.col("light"), F.col("lightest.component")).otherwise(F.col("component"))
    held = told.select("doc_id", "block", "weight", "light", least.alias("least"), group.alias("component"), F.explode("apart").alias("token"))
    shared = held.groupBy("block", "token").agg(F.count("*").alias("n"), (F.min("component") < F.max("component")).alias("open")).where("open").select("block", "token", "n")
    of = ["doc_id", "block", "weight", "light", "least", "component"]
    rare_first = held.join(shared, ["block", "token"]).groupBy(of).agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("apart")).where(F.size("apart") >= F.col("least"))
    posted = _saved(rare_first.select(*of, F.size("apart").alias("n_apart"), F.posexplode(F.slice("apart", F.lit(1), F.size("apart") - F.col("least") + 1)).alias("place", "at"))
                    .select("block", "at.token", "doc_id", "component", "weight", "light", (F.col("n_apart") - F.col("place")).alias("rest")), "crowd-prefixes")
    a, b = posted.where("not light").alias("a"), posted.alias("b")
    pairs = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.token") == F.col("b.token")) & (F.col("a.component") != F.col("b.component"))
                   & (F.col("b.light") | (F.col("a.doc_id") < F.col("b.doc_id"))) & (each * F.least("a.rest", "b.rest") >= F.col("a.weight") + F.col("b.weight")))
    return sure.union(_verified(pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), classes, percent))


def _links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b"))


def _saved(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder; smaller there than a checkpoint, which isn't compressed."""
    path = new_work_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def near_duplicate_groups(documents: DataFrame, *, percent: int = 75) -> DataFrame:
    """Groups documents linked by a shingle-set similarity of at least ``percent`` hundredths.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest doc_id reachable by links, itself included) and
    ``class_id`` (smallest doc_id with the same set). Null, empty and blank texts
    have no shingles and no links. Repeated rows count once; rows without a doc_id
    are left out; an empty table gives an empty result. Texts are taken whole;
    letters A to Z count as lower case.
    """
    sets = _saved(shared_shingles(documents, percent), "shingle-sets")
    shared = sets.where("tokens is not null")
    # Equal sets consist of shared tokens alone, so they show in tokens.
    keyed = shared.select("doc_id", "n_shingles", F.xxhash64("tokens").alias("h1"), F.hash("tokens").alias("h2"),
                          F.when(F.size("tokens") == F.col("n_shingles"), F.lit(-1)).otherwise(F.col("doc_id")).alias("alone"))
    same = ["n_shingles", "h1", "h2", "alone"]
    copies = keyed.join(keyed.groupBy(same).agg(F.min("doc_id").alias("class_id")), same).select("doc_id", "class_id").checkpoint()

    # Only one document of each class is compared, so later steps don't move its copies.
    classes = _saved(shared.withColumn("n_shared", F.size("tokens")).join(copies.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi"), "shingle-classes")
    prefixes = _prefixes(classes, percent)

    groups = components(_verified(_hub_pairs(prefixes, percent), classes, percent)).checkpoint()
    blocks = _blocks(prefixes, groups)
    crowded = blocks.where("crowded").select("doc_id", "component", "block")
    if not crowded.isEmpty():
        groups = components(_links(groups).union(_crowd_links(classes, crowded, percent))).checkpoint()
    blocks = blocks.select("doc_id", "block")
    prefixes = _open_prefixes(prefixes, blocks)

    # What is left: pairs across groups that share a prefix token under every order. Groups are joined to documents, not to their many tokens.
    grouped = prefixes.join(blocks, "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    across = []
    for k in range(ORDERS):
        held = _posted(grouped, k, "component", "block").select("token", "doc_id", "component", "block", F.col("n_shingles").alias("n"), (F.col("n_shared") - F.col("place")).alias("rest"))
        a, b = held.alias("a"), held.alias("b")
        # After the first shared token, no more can be shared than the shorter rest of the two.
        enough = (100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.n") + F.col("b.n"))
        across.append(a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component"))
                             & (F.col("a.block") != F.col("b.block")) & enough & _sizes_allow(F.col("a.n"), F.col("b.n"), percent))
                      .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    further = _verified(reduce(lambda x, y: x.join(y, ["a", "b"], "left_semi"), across), classes, percent)
    joined = components(_links(groups).union(further))

    found = copies.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("component", "class_id").alias("component_id"))
    return (sets.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("class_id", "doc_id").alias("class_id")))
