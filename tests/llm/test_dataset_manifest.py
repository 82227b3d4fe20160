"""The hash tree against one built whole in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm.dataset_manifest import prove_rows, row_digest

SCHEMA = "tree string, id long, leaf string, now string"


def h(text):
    return sha256(text.encode()).hexdigest()


def whole_tree(leaves):
    """Root, and each leaf's siblings as (left, right) from the bottom up."""
    nodes, paths = [(leaf, [k]) for k, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 3):
            run = nodes[k : k + 3]
            for j, (_, under) in enumerate(run):
                for leaf in under:
                    paths[leaf].append(("".join(x for x, _ in run[:j]), "".join(x for x, _ in run[j + 1 :])))
            above.append((h("".join(x for x, _ in run)), [leaf for _, under in run for leaf in under]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3])):
        trees.setdefault(row[0], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {name: whole_tree([r[2] for r in trees[name]]) for name in names}
    root, above = whole_tree([inner[name][0] for name in names])
    for name, upper in zip(names, above):
        subroot, paths = inner[name]
        for (_, row_id, leaf, now), path in zip(trees[name], paths):
            node = now
            for left, right in path + upper:
                node = h(left + node + right)
            yield row_id, leaf, subroot, root, h("".join(a + b for a, b in path + upper)), node, now != leaf


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_proofs_equal_those_of_a_whole_tree(spark, levels):
    rows = [(f"s{k % 3}" if k % 50 else None, k * 7 % 101, h(f"a{k}"), h(f"a{k}" if k % 2 else f"b{k}")) for k in range(101)]
    rows += [("é", 5, h("alone"), h("alone")), ("", 1, h("x"), h("y")), ("", 1, h("x"), h("y")), ("", None, h("n"), h("n"))]
    rows += [("big", k, h(f"big{k}"), h(f"big{k}")) for k in range(82)]
    found = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), levels=levels).collect()
    assert sorted(((*r[:6], r.copied > 0) for r in found), key=repr) == sorted(expected(rows), key=repr)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = prove_rows(spark.createDataFrame([("a", 1, h("x"), h("y"))], SCHEMA)).collect()
    assert [tuple(r) for r in one] == [(1, h("x"), h("x"), h("x"), h(""), h("y"), 1)]
    assert prove_rows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    rows = spark.createDataFrame([(1, None, "é"), (None, "", "a:b")], "a long, b string, c string")
    assert [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()] == [h("1:1-2:é"), h("-0:3:a:b")]
