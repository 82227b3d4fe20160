"""Jobs over till receipts: scanned lines, receipt headers, shops, catalog, change feed.

Transactions are the baskets of ``receipt_baskets`` (one per receipt with
scanned lines). Relative support is 8% with truncating threshold arithmetic.
Every function takes ``(spark, root)`` with ``root`` the folder of the
Parquet tables; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import utc_date
from tillroll.operators import approx, changes, counting, support, validation
from tillroll.plans.duckdb_sql import frequent_itemsets_sql, mining_run_lines_sql
from tillroll.plans.mining_job import run_mining_job
from tillroll.session import new_work_dir
from tillroll.sources import baskets as bk
from tillroll.sources.tables import read_table
from tillroll.sources.text_sink import publish

MIN_SUPPORT = 0.08
APPROX_RELATIVE_ERROR = 0.001
QUANTILES = (0.5, 0.9, 0.99)
UNKNOWN_REGION = "unknown"


def baskets_of(spark: SparkSession, root: str, with_first_scan: bool = False) -> DataFrame:
    return bk.receipt_baskets(read_table(spark, root, "receipt_lines"), with_first_scan)


def line_items_of(spark: SparkSession, root: str) -> DataFrame:
    return bk.receipt_line_items(read_table(spark, root, "receipt_lines"))


def _frequent(line_items: DataFrame) -> DataFrame:
    return support.frequent_items_of_long(line_items, ["receipt_id"], "item_code", MIN_SUPPORT)


def receipt_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per receipt with scanned lines; copies of a line count once."""
    return baskets_of(spark, root)


def receipt_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Items scanned often enough to reach 8% of the receipt baskets.

    Counted from the distinct scanned lines directly (long form), which gives
    the basket counts without assembling any basket.
    """
    return _frequent(line_items_of(spark, root))


def region_of(region) -> F.Column:
    """Region trimmed of surrounding white space and lower-cased; null if absent."""
    return F.lower(F.regexp_replace(region, r"^\s+|\s+$", ""))


def frequent_items_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Frequent items per shop region, each region with its own threshold."""
    receipts = read_table(spark, root, "receipts").select("receipt_id", "shop_id")
    shops = read_table(spark, root, "shops").select("shop_id", "region")
    region = F.coalesce(region_of(F.col("region")), F.lit(UNKNOWN_REGION)).alias("region")

    def located(rows: DataFrame) -> DataFrame:
        return rows.join(receipts, "receipt_id", "left").join(shops, "shop_id", "left").select(
            region, *rows.columns)

    scanned = read_table(spark, root, "receipt_lines").select("receipt_id").distinct()
    items = line_items_of(spark, root).select("receipt_id", "item_code")
    return support.grouped_frequent_items_long(located(items), located(scanned).distinct(), ["region"],
                                               "item_code", MIN_SUPPORT)


def frequent_items_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Frequent items per calendar month (UTC) of each receipt's first scan."""
    lines = read_table(spark, root, "receipt_lines")
    firsts = lines.where("receipt_id is not null").groupBy("receipt_id").agg(
        F.date_format(utc_date(F.min("scanned_at")), "yyyy-MM").alias("month"))
    monthly = bk.receipt_line_items(lines).join(firsts, "receipt_id")
    return support.grouped_frequent_items_long(monthly, firsts, ["month"], "item_code", MIN_SUPPORT)


def frequent_items_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Frequent receipt items labelled with catalog name and department."""
    products = read_table(spark, root, "products").select(
        F.col("item_code").alias("item"), "product_name", "dept")
    return receipt_frequent_items(spark, root).join(products, "item", "left").select(
        "item", "support", "product_name", "dept")


def receipt_lines_validation(spark: SparkSession, root: str) -> DataFrame:
    """Scanned lines with problems; the raw problem lines go to a quarantine table."""
    lines = read_table(spark, root, "receipt_lines")
    problems = validation.receipt_line_problems(
        lines, read_table(spark, root, "receipts"), read_table(spark, root, "products"))
    problems = problems.checkpoint(eager=True)
    publish(validation.quarantined_lines(lines, problems),
            new_work_dir(spark, "receipt_lines_quarantine"), "parquet")
    return problems


def receipt_change_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current basket of every receipt the change feed touches.

    The feed is applied to a fresh current-basket table, which is read back.
    """
    table = changes.CurrentBasketTable(spark, new_work_dir(spark, "current_baskets"))
    table.apply(read_table(spark, root, "receipt_changes"), 0)
    return table.read()


def current_basket_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Frequent items at 8% over till baskets overlaid with the change feed."""
    winners = changes.winning_changes(read_table(spark, root, "receipt_changes"))
    return _frequent(changes.overlay_line_items(line_items_of(spark, root), winners))


def approx_frequent_items(spark: SparkSession, root: str) -> DataFrame:
    """Frequent receipt items from bounded-memory summaries (error 0.1% of occurrences)."""
    return approx.approx_frequent_items_long(line_items_of(spark, root), ["receipt_id"], "item_code",
                                             MIN_SUPPORT, APPROX_RELATIVE_ERROR)


def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct item codes on the scanned lines."""
    return approx.approx_distinct(read_table(spark, root, "receipt_lines"), "item_code")


def approx_basket_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of basket length (items, repeats counted)."""
    sizes = line_items_of(spark, root).groupBy("receipt_id").agg(
        F.count("item_code").cast("int").alias("n_items"))
    found = approx.approx_quantiles(sizes, "n_items", QUANTILES)
    return found.select(F.col("q").cast("double").alias("q"), F.col("n_items").cast("int"))


def receipt_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Every set of items scanned together on at least 8% of the receipts (Apriori).

    Support counts receipts holding all items of the set; size 1 included.
    Read from the de-duplicated lines in long form.
    """
    return counting.frequent_itemsets_long(line_items_of(spark, root), ["receipt_id"], "item_code",
                                           MIN_SUPPORT)


def receipt_mining_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole mining job over receipt baskets at 8% support."""
    long_items = line_items_of(spark, root).withColumnRenamed("item_code", "item")
    return run_mining_job(baskets_of(spark, root), bk.RECEIPT_KEYS,
                          new_work_dir(spark, "receipt_mining_run"), MIN_SUPPORT, 0,
                          long_items=long_items)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results

_BASKETS = """baskets AS (
    SELECT receipt_id,
           coalesce(list(item_code ORDER BY line_no, item_code) FILTER (WHERE item_code IS NOT NULL),
                    []::VARCHAR[]) AS items
    FROM (SELECT DISTINCT receipt_id, line_no, item_code FROM receipt_lines)
    GROUP BY receipt_id)"""


def _frequent_sql(tx: str) -> str:
    return f"""th AS (
    SELECT floor(count(*)::REAL::DOUBLE * {MIN_SUPPORT}::DOUBLE)::BIGINT AS min_count FROM {tx}),
occ AS (SELECT item, count(*)::BIGINT AS support
        FROM (SELECT unnest(items) AS item FROM {tx}) GROUP BY item),
f1 AS (SELECT item, support FROM occ WHERE support >= (SELECT min_count FROM th))"""


def _grouped_sql(tx: str, group: str) -> str:
    return f"""gth AS (
    SELECT {group}, count(*)::BIGINT AS n_txn,
           floor(count(*)::REAL::DOUBLE * {MIN_SUPPORT}::DOUBLE)::BIGINT AS min_count
    FROM {tx} GROUP BY {group}),
gocc AS (SELECT {group}, item, count(*)::BIGINT AS support
         FROM (SELECT {group}, unnest(items) AS item FROM {tx}) GROUP BY {group}, item)
SELECT o.{group}, o.item, o.support, t.n_txn, t.min_count
FROM gocc o JOIN gth t ON o.{group} = t.{group} WHERE o.support >= t.min_count"""


_WINNERS = """winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY version DESC, change_id DESC)
                  AS rn
        FROM receipt_changes) WHERE rn = 1)"""

RECEIPT_BASKETS_SQL = f"WITH {_BASKETS} SELECT receipt_id, items FROM baskets"
RECEIPT_FREQUENT_ITEMS_SQL = f"WITH {_BASKETS}, {_frequent_sql('baskets')} SELECT item, support FROM f1"
FREQUENT_ITEMS_BY_REGION_SQL = f"""WITH {_BASKETS},
regional AS (
    SELECT coalesce(lower(regexp_replace(s.region, '^\\s+|\\s+$', '', 'g')), '{UNKNOWN_REGION}')
               AS region, b.items
    FROM baskets b LEFT JOIN receipts r ON b.receipt_id = r.receipt_id
         LEFT JOIN shops s ON r.shop_id = s.shop_id),
{_grouped_sql('regional', 'region')}"""
FREQUENT_ITEMS_BY_MONTH_SQL = f"""WITH {_BASKETS},
firsts AS (SELECT receipt_id, strftime(timezone('UTC', min(scanned_at)), '%Y-%m') AS month
           FROM receipt_lines GROUP BY receipt_id),
monthly AS (SELECT f.month, b.items FROM baskets b JOIN firsts f ON b.receipt_id = f.receipt_id),
{_grouped_sql('monthly', 'month')}"""
FREQUENT_ITEMS_WITH_NAMES_SQL = f"""WITH {_BASKETS}, {_frequent_sql('baskets')}
SELECT f1.item, f1.support, p.product_name, p.dept
FROM f1 LEFT JOIN products p ON p.item_code = f1.item"""
RECEIPT_LINES_VALIDATION_SQL = """WITH g AS (
    SELECT receipt_id, line_no, count(*)::INT AS copies, any_value(item_code) AS item_code,
           any_value(qty) AS qty
    FROM receipt_lines GROUP BY receipt_id, line_no),
flags AS (
    SELECT g.receipt_id, g.line_no, g.copies,
           r.receipt_id IS NULL AS orphan,
           g.item_code IS NULL AS null_item,
           (g.item_code IS NOT NULL AND p.item_code IS NULL) AS unknown_item,
           (g.qty IS NULL OR g.qty <= 0) AS bad_qty
    FROM g LEFT JOIN receipts r ON g.receipt_id = r.receipt_id
         LEFT JOIN products p ON g.item_code = p.item_code)
SELECT * FROM flags WHERE copies > 1 OR orphan OR null_item OR unknown_item OR bad_qty"""
RECEIPT_CHANGE_MERGE_SQL = f"""WITH {_WINNERS}
SELECT receipt_id, version, shop_id, event_time,
       coalesce(list_filter(items, lambda x: x IS NOT NULL), []::VARCHAR[]) AS items
FROM winners WHERE op <> 'delete'"""
CURRENT_BASKET_FREQUENT_ITEMS_SQL = f"""WITH {_BASKETS}, {_WINNERS},
cur AS (
    SELECT CASE WHEN w.receipt_id IS NOT NULL
                THEN coalesce(list_filter(w.items, lambda x: x IS NOT NULL), []::VARCHAR[])
                ELSE b.items END AS items
    FROM baskets b FULL OUTER JOIN winners w ON b.receipt_id = w.receipt_id
    WHERE w.op IS NULL OR w.op <> 'delete'),
{_frequent_sql('cur')}
SELECT item, support FROM f1"""
RECEIPT_MINING_RUN_SQL = mining_run_lines_sql(
    _BASKETS + ",\ntx AS (SELECT receipt_id, items FROM baskets)", MIN_SUPPORT)
RECEIPT_FREQUENT_ITEMSETS_SQL = frequent_itemsets_sql(
    _BASKETS + ",\ntx AS (SELECT receipt_id, items FROM baskets)", MIN_SUPPORT)
