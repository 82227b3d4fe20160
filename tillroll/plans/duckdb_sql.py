"""DuckDB SQL that states the lines of a whole mining run, for testing the jobs.

``mining_run_lines_sql`` takes the SQL of a ``tx`` common table expression
(one row per transaction with an ``items`` list) and returns a statement
whose rows are ``(result, k, line)``: every line of the seven written
results of a run at the given support and automatic size bound.
"""

from __future__ import annotations


def mining_run_lines_sql(tx_cte: str, min_support: float) -> str:
    return f"""WITH RECURSIVE {tx_cte},
th AS (SELECT floor(count(*)::REAL::DOUBLE * {min_support}::DOUBLE)::BIGINT AS min_count FROM tx),
occ AS (SELECT item, count(*)::BIGINT AS support
        FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item),
f1 AS (SELECT item, support FROM occ WHERE support >= (SELECT min_count FROM th)),
vocab AS (SELECT coalesce(list(item ORDER BY item), []::VARCHAR[]) AS vocab FROM f1),
pruned AS (
    SELECT list_filter(items, lambda x: list_contains(vocab, x)) AS items
    FROM tx, vocab WHERE len(list_filter(items, lambda x: list_contains(vocab, x))) > 0),
encoded AS (
    SELECT array_to_string(list_transform(vocab, lambda v:
               CASE WHEN list_contains(items, v) THEN '1' ELSE '0' END), '') AS bitmap
    FROM pruned, vocab),
patterns AS (SELECT bitmap, count(*)::BIGINT AS n_txn FROM encoded GROUP BY bitmap),
hist AS (SELECT length(replace(bitmap, '0', ''))::INT AS n_items, sum(n_txn)::BIGINT AS n_txn
         FROM patterns GROUP BY 1),
feasible AS (
    SELECT k::INT AS k, sum(n_txn)::BIGINT AS n_txn
    FROM (SELECT unnest(generate_series(2, n_items)) AS k, n_txn FROM hist WHERE n_items >= 2)
    GROUP BY k HAVING sum(n_txn) >= (SELECT min_count FROM th)),
lim AS (SELECT max(k) AS top FROM feasible),
ranked AS (
    SELECT item, row_number() OVER (ORDER BY
        (CASE WHEN regexp_full_match(item, '[+-]?[0-9]+') THEN try_cast(item AS BIGINT) END) IS NULL,
        CASE WHEN regexp_full_match(item, '[+-]?[0-9]+') THEN try_cast(item AS BIGINT) END,
        item) AS kr
    FROM f1),
cands(k, items, first_kr, last) AS (
    SELECT 2, [a.item, b.item], a.kr, b.item FROM ranked a JOIN ranked b ON a.kr < b.kr
    UNION ALL
    SELECT c.k + 1, list_append(c.items, r.item), c.first_kr, r.item
    FROM cands c JOIN ranked r ON r.kr > c.first_kr AND r.item > c.last
    WHERE c.k + 1 <= (SELECT top FROM lim)),
cbits AS (
    SELECT c.k, c.items, array_to_string(list_transform(vocab, lambda v:
               CASE WHEN list_contains(c.items, v) THEN '1' ELSE '0' END), '') AS bitmap
    FROM cands c, vocab WHERE c.k <= (SELECT top FROM lim))
SELECT 'frequent_items' AS result, NULL::INT AS k, item || chr(9) || support::VARCHAR AS line FROM f1
UNION ALL SELECT 'pruned', NULL::INT, array_to_string(items, ' ') FROM pruned
UNION ALL SELECT 'patterns', NULL::INT, bitmap || chr(9) || n_txn::VARCHAR FROM patterns
UNION ALL SELECT 'histogram', NULL::INT, n_items::VARCHAR || chr(9) || n_txn::VARCHAR FROM hist
UNION ALL SELECT 'feasible', NULL::INT, k::VARCHAR || chr(9) || n_txn::VARCHAR FROM feasible
UNION ALL SELECT 'candidates', k::INT, array_to_string(items, ' ') FROM cbits
UNION ALL SELECT 'candidate_bitmaps', k::INT, bitmap FROM cbits"""


def frequent_itemsets_sql(tx_cte: str, min_support: float) -> str:
    """``(k, items, support)``: every itemset held by at least min_count transactions."""
    return f"""WITH RECURSIVE {tx_cte},
th AS (SELECT floor(count(*)::REAL::DOUBLE * {min_support}::DOUBLE)::BIGINT AS min_count FROM tx),
presence AS (SELECT item, count(*)::BIGINT AS support
             FROM (SELECT unnest(list_distinct(items)) AS item FROM tx) GROUP BY item),
l1 AS (SELECT item, support FROM presence WHERE support >= (SELECT min_count FROM th)),
sets AS (
    SELECT list_filter(list_distinct(items), lambda x: list_contains(l1s, x)) AS s
    FROM tx, (SELECT list(item) AS l1s FROM l1)),
fis(k, items, last, support) AS (
    SELECT 1, [item], item, support FROM l1
    UNION ALL
    SELECT f.k + 1, list_append(f.items, l.item), l.item, count(*)::BIGINT
    FROM fis f JOIN l1 l ON l.item > f.last
         JOIN sets t ON list_has_all(t.s, list_append(f.items, l.item))
    GROUP BY f.k, f.items, l.item
    HAVING count(*) >= (SELECT min_count FROM th))
SELECT k::INT AS k, items, support FROM fis"""


def grown_itemsets_sql(tx_cte: str, min_support: float) -> str:
    """Common table expressions up to ``fis(k, items, support)``: itemsets of at least min_count transactions, 2 at least.

    ``tx_cte`` defines ``tx`` with the distinct ``items`` of each transaction. Sets grow
    by items that follow in the transactions holding them, which suits low supports.
    """
    return f"""WITH RECURSIVE {tx_cte},
th AS (SELECT greatest(2, floor(count(*)::REAL::DOUBLE * {min_support}::DOUBLE))::BIGINT AS min_count FROM tx),
singles AS (SELECT item, count(*)::BIGINT AS support FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item HAVING count(*) >= (SELECT min_count FROM th)),
kept AS (SELECT list_filter(items, lambda x: list_contains(vocab, x)) AS s FROM tx, (SELECT list(item) AS vocab FROM singles)),
fis(k, items, support) AS (
    SELECT 1, [item], support FROM singles
    UNION ALL
    SELECT any_value(k) + 1, list_append(items, item), count(*)::BIGINT
    FROM (SELECT f.k, f.items, unnest(t.s) AS item FROM fis f JOIN kept t ON list_has_all(t.s, f.items))
    WHERE item > items[-1] GROUP BY items, item HAVING count(*) >= (SELECT min_count FROM th))"""
