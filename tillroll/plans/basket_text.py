"""Jobs over exported basket text (the ``basket_text`` table).

Every function takes ``(spark, root)``: ``root`` is the folder holding the
Parquet tables. Transactions are the distinct ``(file_name, line_no)`` lines,
split on spaces (``basket_text_transactions``). Unless stated otherwise the
relative support is 5% with truncating threshold arithmetic and the automatic
size bound.

Each ``*_SQL`` constant is a DuckDB statement over the same tables that states
what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import joined_items
from tillroll.operators import candidates as cand
from tillroll.operators import counting, rules, support, transactions, validation
from tillroll.plans.duckdb_sql import mining_run_lines_sql
from tillroll.plans.miner import BasketMiner
from tillroll.plans.mining_job import run_mining_job
from tillroll.session import new_work_dir
from tillroll.sources.baskets import BASKET_TEXT_KEYS, basket_text_transactions
from tillroll.sources.tables import read_table
from tillroll.sources.text_sink import check_writable, publish, tab_line

MIN_SUPPORT = 0.05
FIXED_MAX_LEN = 3


def transactions_of(spark: SparkSession, root: str) -> DataFrame:
    return basket_text_transactions(read_table(spark, root, "basket_text"))


def _line_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction without its text: copies of a line are whole copies."""
    return read_table(spark, root, "basket_text").select(*BASKET_TEXT_KEYS).distinct()


def miner_of(spark: SparkSession, root: str, min_support=MIN_SUPPORT, max_len=0) -> BasketMiner:
    return BasketMiner(transactions_of(spark, root), BASKET_TEXT_KEYS, min_support, max_len)


# ---------------------------------------------------------------------------
# Reading and counting


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One transaction per distinct text line, items in line order."""
    return transactions_of(spark, root)


def transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of transactions, blank lines included."""
    return support.transaction_count(_line_keys(spark, root))


def support_threshold(spark: SparkSession, root: str) -> DataFrame:
    """``(n_txn, min_count)`` at 5% support, truncating."""
    return support.support_threshold(_line_keys(spark, root), MIN_SUPPORT)


def item_occurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each item, repeats inside a transaction included."""
    return support.item_counts(transactions_of(spark, root))


def item_basket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions holding each item at least once (textbook support)."""
    return support.item_counts(transactions_of(spark, root), distinct=True)


def frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose occurrence count reaches the 5% threshold (F1)."""
    return support.frequent_items_of(transactions_of(spark, root), MIN_SUPPORT)


def textbook_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Presence support against ``ceil(N * 0.05)`` in exact decimals."""
    tx = transactions_of(spark, root)
    threshold = support.support_threshold(tx, MIN_SUPPORT, rounding="ceil")
    return support.frequent_items(support.item_counts(tx, distinct=True), threshold)


# ---------------------------------------------------------------------------
# Dictionary, pruning, ordering, encoding


def item_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Bit position of each frequent item, in byte order of its text."""
    return miner_of(spark, root).dictionary.entries


def prune_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions reduced to their frequent items; empty ones dropped."""
    return miner_of(spark, root).pruned.select(*BASKET_TEXT_KEYS, "items")


def order_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Pruned transactions in written order: by character length compared as text.

    The ordered lines are also written as text (in ``row_order``) to a fresh
    folder under the shared folder.
    """
    miner = miner_of(spark, root)
    check_writable(miner.frequent)
    ordered = transactions.order_by_length(miner.pruned, BASKET_TEXT_KEYS)
    publish(ordered.select(joined_items("items")), new_work_dir(spark, "pruned_by_length"))
    return ordered.select(*BASKET_TEXT_KEYS, "items", "length_key", "row_order")


def order_by_item_count(spark: SparkSession, root: str) -> DataFrame:
    """Pruned transactions ordered numerically by their number of items."""
    ordered = transactions.order_by_item_count(miner_of(spark, root).pruned, BASKET_TEXT_KEYS)
    return ordered.select(*BASKET_TEXT_KEYS, "items", "n_items", "row_order")


def encode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Bitmap of each pruned transaction over the frequent items."""
    return miner_of(spark, root).encoded.select(*BASKET_TEXT_KEYS, "bitmap")


def pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bitmaps with their number of transactions."""
    return miner_of(spark, root).patterns.select("bitmap", "n_txn")


# ---------------------------------------------------------------------------
# Lengths and candidates


def length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pruned transactions by number of distinct frequent items."""
    return miner_of(spark, root).histogram


def feasible_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Sizes k >= 2 held by at least ``min_count`` transactions."""
    return miner_of(spark, root).feasible


def max_itemset_length(spark: SparkSession, root: str) -> DataFrame:
    """Greatest feasible size: an upper bound on frequent itemset size."""
    return miner_of(spark, root).bound_frame


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of frequent items, key-smaller item first."""
    miner = miner_of(spark, root)
    return cand.candidate_pairs(miner.candidate_dictionary, miner.dictionary).select("k", "items")


def extend_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Size-3 candidates from the pairs, joined on their shared first item."""
    return cand.extend_candidates(candidate_pairs(spark, root))


def generate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """All candidates from size 2 up to the automatic bound."""
    return miner_of(spark, root).candidates.select("k", "items")


def generate_candidates_fixed_len(spark: SparkSession, root: str) -> DataFrame:
    """All candidates up to an explicit maximum length of 3."""
    return miner_of(spark, root, max_len=FIXED_MAX_LEN).candidates.select("k", "items")


def encode_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Bitmap of every generated candidate, with the transactions' positions."""
    return miner_of(spark, root).encoded_candidates().select("k", "items", "bitmap")


def candidate_count_estimate(spark: SparkSession, root: str) -> DataFrame:
    """C(m, k) for each size up to the bound, before anything is generated."""
    return miner_of(spark, root).candidate_count_estimate()


# ---------------------------------------------------------------------------
# Support of itemsets


def candidate_support_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions holding all items of each generated candidate."""
    return miner_of(spark, root).candidate_supports().select("k", "items", "support")


def frequent_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of frequent items held together by at least ``min_count`` transactions."""
    return miner_of(spark, root).frequent_pairs()


def apriori_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Every itemset, of any size, held by at least ``min_count`` transactions."""
    tx = transactions_of(spark, root)
    threshold = support.support_threshold(tx, MIN_SUPPORT)
    return counting.frequent_itemsets(tx, threshold)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """All rules between the frequent itemsets, with support, confidence and lift."""
    return rules.association_rules(apriori_frequent_itemsets(spark, root), transaction_count(spark, root))


def basket_text_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems of every exported line; tab or CR lines are copied to a quarantine table.

    The quarantine only sets lines aside: mining still reads every line.
    """
    raw = read_table(spark, root, "basket_text")
    publish(validation.basket_text_quarantine(raw), new_work_dir(spark, "basket_text_quarantine"),
            "parquet")
    return validation.basket_text_profile(raw)


# ---------------------------------------------------------------------------
# Whole runs


def count_and_prune_run(spark: SparkSession, root: str) -> DataFrame:
    """Count items into frequent items, then write the pruned lines by length key.

    Writes both as text under a fresh output folder and returns their lines:
    ``(result, line, length_key, row_order)``.
    """
    miner = miner_of(spark, root)
    check_writable(miner.frequent)
    out = new_work_dir(spark, "count_and_prune")
    freq = miner.frequent.select(F.lit("frequent_items").alias("result"),
                                 tab_line("item", "support").alias("line"),
                                 F.lit(None).cast("string").alias("length_key"),
                                 F.lit(None).cast("bigint").alias("row_order"))
    ordered = transactions.order_by_length(miner.pruned, BASKET_TEXT_KEYS)
    pruned = ordered.select(F.lit("pruned").alias("result"), joined_items("items").alias("line"),
                            "length_key", "row_order")
    publish(freq.select("line"), f"{out}/frequent_items")
    publish(pruned.select("line"), f"{out}/pruned")
    return freq.unionByName(pruned)


def basket_mining_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole mining job at 5% support, written under a fresh output root."""
    return run_mining_job(transactions_of(spark, root), BASKET_TEXT_KEYS,
                          new_work_dir(spark, "basket_mining_run"), MIN_SUPPORT, 0)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the same tables

_TX = """tx AS (
    SELECT file_name, line_no,
           list_filter(string_split(any_value(line), ' '), lambda x: x <> '') AS items
    FROM basket_text GROUP BY file_name, line_no)"""
_THRESHOLD = f"""th AS (
    SELECT count(*)::BIGINT AS n_txn,
           floor(count(*)::REAL::DOUBLE * {MIN_SUPPORT}::DOUBLE)::BIGINT AS min_count
    FROM tx)"""
_OCCURRENCES = """occ AS (
    SELECT item, count(*)::BIGINT AS support
    FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item)"""
_PRESENCE = """presence AS (
    SELECT item, count(*)::BIGINT AS support
    FROM (SELECT unnest(list_distinct(items)) AS item FROM tx) GROUP BY item)"""
_F1 = """f1 AS (SELECT occ.item, occ.support FROM occ, th WHERE occ.support >= th.min_count)"""
_VOCAB = """vocab AS (
    SELECT coalesce(list(item ORDER BY item), []::VARCHAR[]) AS vocab FROM f1)"""
_PRUNED = """pruned AS (
    SELECT file_name, line_no, list_filter(items, lambda x: list_contains(vocab, x)) AS items
    FROM tx, vocab
    WHERE len(list_filter(items, lambda x: list_contains(vocab, x))) > 0)"""
_ENCODED = """encoded AS (
    SELECT file_name, line_no,
           array_to_string(list_transform(vocab, lambda v:
               CASE WHEN list_contains(items, v) THEN '1' ELSE '0' END), '') AS bitmap
    FROM pruned, vocab)"""
_PATTERNS = """patterns AS (SELECT bitmap, count(*)::BIGINT AS n_txn FROM encoded GROUP BY bitmap)"""
_HISTOGRAM = """hist AS (
    SELECT length(replace(bitmap, '0', ''))::INT AS n_items, sum(n_txn)::BIGINT AS n_txn
    FROM patterns GROUP BY 1)"""
_FEASIBLE = """feasible AS (
    SELECT k::INT AS k, sum(n_txn)::BIGINT AS n_txn
    FROM (SELECT unnest(generate_series(2, n_items)) AS k, n_txn FROM hist WHERE n_items >= 2)
    GROUP BY k HAVING sum(n_txn) >= (SELECT min_count FROM th))"""
_BOUND = """bound AS (SELECT max(k)::INT AS max_k FROM feasible)"""
_RANKED = """ranked AS (
    SELECT item, row_number() OVER (ORDER BY
        (CASE WHEN regexp_full_match(item, '[+-]?[0-9]+') THEN try_cast(item AS BIGINT) END) IS NULL,
        CASE WHEN regexp_full_match(item, '[+-]?[0-9]+') THEN try_cast(item AS BIGINT) END,
        item) AS kr
    FROM f1)"""
_PAIRS = """pairs AS (
    SELECT 2 AS k, [a.item, b.item] AS items FROM ranked a JOIN ranked b ON a.kr < b.kr)"""
_CANDIDATES = """cands(k, items, first_kr, last) AS (
    SELECT 2, [a.item, b.item], a.kr, b.item FROM ranked a JOIN ranked b ON a.kr < b.kr
    UNION ALL
    SELECT c.k + 1, list_append(c.items, r.item), c.first_kr, r.item
    FROM cands c JOIN ranked r ON r.kr > c.first_kr AND r.item > c.last
    WHERE c.k + 1 <= (SELECT top FROM lim))"""
_AUTO_LIMIT = """lim AS (SELECT max_k AS top FROM bound)"""
_FIXED_LIMIT = f"""lim AS (SELECT {FIXED_MAX_LEN} AS top)"""
_CANDIDATE_BITS = """cbits AS (
    SELECT c.k, c.items, array_to_string(list_transform(vocab, lambda v:
               CASE WHEN list_contains(c.items, v) THEN '1' ELSE '0' END), '') AS bitmap
    FROM cands c, vocab WHERE c.k <= (SELECT top FROM lim))"""

_MINING = ",\n".join([_TX, _THRESHOLD, _OCCURRENCES, _F1, _VOCAB, _PRUNED, _ENCODED, _PATTERNS,
                      _HISTOGRAM, _FEASIBLE, _BOUND, _RANKED])

READ_TRANSACTIONS_SQL = f"WITH {_TX} SELECT file_name, line_no, items FROM tx"
TRANSACTION_COUNT_SQL = f"WITH {_TX} SELECT count(*)::BIGINT AS n_txn FROM tx"
SUPPORT_THRESHOLD_SQL = f"WITH {_TX}, {_THRESHOLD} SELECT n_txn, min_count FROM th"
ITEM_OCCURRENCE_COUNTS_SQL = f"WITH {_TX}, {_OCCURRENCES} SELECT item, support FROM occ"
ITEM_BASKET_COUNTS_SQL = f"WITH {_TX}, {_PRESENCE} SELECT item, support FROM presence"
FREQUENT_ITEMS_SQL = f"WITH {_TX}, {_THRESHOLD}, {_OCCURRENCES}, {_F1} SELECT item, support FROM f1"
TEXTBOOK_FREQUENT_ITEMS_SQL = f"""WITH {_TX}, {_PRESENCE}
SELECT item, support FROM presence
WHERE support >= (SELECT ceil((count(*)::DECIMAL(20,0)) * {MIN_SUPPORT}::DECIMAL(20,2))::BIGINT FROM tx)"""
ITEM_DICTIONARY_SQL = f"""WITH {_MINING}
SELECT item, (row_number() OVER (ORDER BY item) - 1)::INT AS pos FROM f1"""
PRUNE_TRANSACTIONS_SQL = f"WITH {_MINING} SELECT file_name, line_no, items FROM pruned"
ORDER_BY_LENGTH_SQL = f"""WITH {_MINING}
SELECT file_name, line_no, items,
       list_sum(list_transform(items, lambda x: length(x)))::BIGINT::VARCHAR AS length_key,
       row_number() OVER (ORDER BY
           list_sum(list_transform(items, lambda x: length(x)))::BIGINT::VARCHAR,
           array_to_string(items, ' '), file_name, line_no)::BIGINT AS row_order
FROM pruned"""
ORDER_BY_ITEM_COUNT_SQL = f"""WITH {_MINING}
SELECT file_name, line_no, items, len(items)::INT AS n_items,
       row_number() OVER (ORDER BY len(items), array_to_string(items, ' '), file_name, line_no)::BIGINT
           AS row_order
FROM pruned"""
ENCODE_TRANSACTIONS_SQL = f"WITH {_MINING} SELECT file_name, line_no, bitmap FROM encoded"
PATTERN_COUNTS_SQL = f"WITH {_MINING} SELECT bitmap, n_txn FROM patterns"
LENGTH_HISTOGRAM_SQL = f"WITH {_MINING} SELECT n_items, n_txn FROM hist"
FEASIBLE_LENGTHS_SQL = f"WITH {_MINING} SELECT k, n_txn FROM feasible"
MAX_ITEMSET_LENGTH_SQL = f"WITH {_MINING} SELECT max_k FROM bound"
CANDIDATE_PAIRS_SQL = f"WITH {_MINING}, {_PAIRS} SELECT k::INT AS k, items FROM pairs"
EXTEND_CANDIDATES_SQL = f"""WITH {_MINING}, {_PAIRS}
SELECT 3 AS k, [a.items[1], a.items[2], b.items[2]] AS items
FROM pairs a JOIN pairs b ON a.items[1] = b.items[1] AND a.items[2] < b.items[2]"""
GENERATE_CANDIDATES_SQL = f"""WITH RECURSIVE {_MINING}, {_AUTO_LIMIT}, {_CANDIDATES}
SELECT k::INT AS k, items FROM cands WHERE k <= (SELECT top FROM lim)"""
GENERATE_CANDIDATES_FIXED_LEN_SQL = f"""WITH RECURSIVE {_MINING}, {_FIXED_LIMIT}, {_CANDIDATES}
SELECT k::INT AS k, items FROM cands WHERE k <= (SELECT top FROM lim)"""
ENCODE_CANDIDATES_SQL = f"""WITH RECURSIVE {_MINING}, {_AUTO_LIMIT}, {_CANDIDATES}, {_CANDIDATE_BITS}
SELECT k::INT AS k, items, bitmap FROM cbits"""
CANDIDATE_COUNT_ESTIMATE_SQL = f"""WITH RECURSIVE {_MINING},
stats AS (SELECT (SELECT count(*) FROM f1)::BIGINT AS m, (SELECT max_k FROM bound) AS max_k),
binom(k, v) AS (
    SELECT 0, 1::HUGEINT
    UNION ALL
    SELECT b.k + 1, b.v * (s.m - b.k) // (b.k + 1) FROM binom b, stats s WHERE b.k + 1 <= s.max_k)
SELECT k::INT AS k, v::BIGINT AS n_candidates FROM binom WHERE k >= 2"""
CANDIDATE_SUPPORT_COUNTS_SQL = f"""WITH RECURSIVE {_MINING}, {_AUTO_LIMIT}, {_CANDIDATES},
{_CANDIDATE_BITS}
SELECT c.k::INT AS k, c.items, coalesce(sum(p.n_txn), 0)::BIGINT AS support
FROM cbits c LEFT JOIN patterns p ON (p.bitmap::BIT & c.bitmap::BIT) = c.bitmap::BIT
GROUP BY c.k, c.items"""
FREQUENT_PAIRS_SQL = f"""WITH {_MINING}, {_PAIRS},
pbits AS (
    SELECT p.items, array_to_string(list_transform(vocab, lambda v:
               CASE WHEN list_contains(p.items, v) THEN '1' ELSE '0' END), '') AS bitmap
    FROM pairs p, vocab)
SELECT 2 AS k, c.items, sum(p.n_txn)::BIGINT AS support
FROM pbits c JOIN patterns p ON (p.bitmap::BIT & c.bitmap::BIT) = c.bitmap::BIT
GROUP BY c.items HAVING sum(p.n_txn) >= (SELECT min_count FROM th)"""
APRIORI_FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_TX}, {_THRESHOLD}, {_PRESENCE},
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
ASSOCIATION_RULES_SQL = f"""WITH s AS ({APRIORI_FREQUENT_ITEMSETS_SQL}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT file_name, line_no FROM basket_text))
SELECT x.items AS antecedent, y.items AS consequent, z.support,
       z.support / x.support AS confidence, z.support / x.support * n / y.support AS lift
FROM s z JOIN s x ON x.k < z.k AND list_has_all(z.items, x.items)
     JOIN s y ON y.k = z.k - x.k AND list_has_all(z.items, y.items) AND NOT list_has_any(x.items, y.items), n
WHERE z.support > 0"""
BASKET_TEXT_VALIDATION_SQL = """WITH g AS (
    SELECT file_name, line_no, count(*)::INT AS copies, any_value(line) AS line
    FROM basket_text GROUP BY file_name, line_no),
t AS (SELECT *, list_filter(string_split(line, ' '), lambda x: x <> '') AS items FROM g)
SELECT file_name, line_no, copies, len(items)::INT AS n_items, len(items) = 0 AS is_blank,
       contains(line, chr(9)) AS has_tab, contains(line, chr(13)) AS has_cr,
       len(list_distinct(items)) < len(items) AS has_repeat,
       regexp_matches(line, '[^\x00-\x7F]') AS has_non_ascii,
       contains(line, chr(9)) OR contains(line, chr(13)) AS quarantined
FROM t"""
BASKET_MINING_RUN_SQL = mining_run_lines_sql(_TX, MIN_SUPPORT)
COUNT_AND_PRUNE_RUN_SQL = f"""WITH {_MINING},
keyed AS (
    SELECT *, list_sum(list_transform(items, lambda x: length(x)))::BIGINT::VARCHAR AS length_key
    FROM pruned)
SELECT 'frequent_items' AS result, item || chr(9) || support::VARCHAR AS line,
       NULL::VARCHAR AS length_key, NULL::BIGINT AS row_order
FROM f1
UNION ALL
SELECT 'pruned', array_to_string(items, ' '), length_key,
       row_number() OVER (ORDER BY length_key, array_to_string(items, ' '), file_name, line_no)::BIGINT
FROM keyed"""
