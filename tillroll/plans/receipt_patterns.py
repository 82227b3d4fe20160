"""What till receipts say about customers and the range: sequences, recommendations, telling itemsets.

Every job works on the baskets of scanned lines, where a line delivered twice counts
once and items are exact strings. Supports are relative and truncated like everywhere
else, but never below two baskets. Every function takes ``(spark, root)`` with
``root`` the folder of the Parquet tables; ``*_SQL`` constants state the same results
in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import growth, revenue, sequences
from tillroll.operators.ordering import with_global_row_number
from tillroll.operators.typical import with_chance
from tillroll.plans.duckdb_sql import grown_itemsets_sql
from tillroll.plans.receipts import UNKNOWN_REGION, line_items_of, region_of
from tillroll.sources.tables import read_table

SEQUENCE_SUPPORT = 0.02
RULE_SUPPORT = 0.01
CLOSED_SUPPORT = 0.001
DEPARTMENT_SUPPORT = 0.05
REGION_SUPPORT = 0.01
#: One in how many cents of total revenue an itemset must bring in (0.5%).
REVENUE_SHARE = 200
N_RECOMMENDED = 3
#: Receipts first scanned from this day on tell whether recommendations came true.
BACKTEST_START = "2026-10-01 00:00:00+00:00"


def _present(spark: SparkSession, root: str) -> DataFrame:
    """The different items of every receipt; a receipt may have a null item beside them."""
    return line_items_of(spark, root).select("receipt_id", F.col("item_code").alias("item")).distinct()


def _cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipts").where("loyalty_card is not null").select("receipt_id", "loyalty_card", "opened_at")


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Items that at least 2% of the loyalty cards bought one after another, each on a later visit.

    Shows what follows a purchase weeks later, which baskets alone can't. A card's
    visits are its receipts with scanned lines, ordered by opening time.
    """
    visits = _present(spark, root).join(_cards(spark, root), "receipt_id").select(
        "loyalty_card", F.struct("opened_at", "receipt_id").alias("visit"), "item").checkpoint()
    _, _, min_count = growth.counts_at_support(visits.select("loyalty_card", "item").distinct(), ["loyalty_card"], "item", SEQUENCE_SUPPORT)
    return sequences.frequent_sequences(visits, "loyalty_card", "visit", "item", min_count)


def recommend(present: DataFrame, bought: DataFrame) -> DataFrame:
    """The three items that each card never bought and its purchases suggest most strongly.

    Rules X -> y come from all baskets in ``present`` (``receipt_id``, ``item``) at
    1% support; ``bought`` has each ``loyalty_card`` with its items, once each. An
    item's score is the highest confidence of any rule whose X the card has bought
    whole. Cards without such a rule get nothing; equal scores go by item.
    """
    counts, _, min_count = growth.counts_at_support(present, ["receipt_id"], "item", RULE_SUPPORT)
    itemsets = growth.grow_itemsets(present.where("item is not null"), ["receipt_id"], "item", counts, min_count)
    each = itemsets.where("k > 1").select("items", "support", F.explode("items").alias("item"))
    given = each.select(F.array_remove("items", F.col("item")).alias("items"), "item", "support")
    rules = given.join(itemsets.select("items", F.col("support").alias("given")), "items").select("items", "item", (F.col("support") / F.col("given")).alias("confidence"))
    owned = bought.join(counts.where(F.col("support") >= min_count).select("item"), "item", "left_semi").checkpoint()
    # The longest sets have no rule left to lead to.
    met = growth.contained_itemsets(owned, ["loyalty_card"], "item", itemsets.join(rules.select("items"), "items", "left_semi").checkpoint())
    # A card meets many sets, and most cards meet the commonest: rules go to them, not they to the rules.
    led_to = rules.groupBy("items").agg(F.collect_list(F.struct("item", "confidence")).alias("led_to")).checkpoint()
    reached = met.join(F.broadcast(led_to) if led_to.count() <= growth.SENT_ITEMSETS else led_to, "items").select("loyalty_card", F.inline("led_to"))
    scores = reached.groupBy("loyalty_card", "item").agg(F.max("confidence").alias("confidence")).join(owned, ["loyalty_card", "item"], "left_anti")
    best = Window.partitionBy("loyalty_card").orderBy(F.desc("confidence"), "item")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= N_RECOMMENDED).select("loyalty_card", "rank", "item", "confidence")


def loyalty_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Three items for every loyalty card to try next, by rules mined from all receipts."""
    present = _present(spark, root).checkpoint()
    return recommend(present, _bought(present, _cards(spark, root)))


def _bought(present: DataFrame, cards: DataFrame) -> DataFrame:
    return present.where("item is not null").join(cards, "receipt_id").select("loyalty_card", "item").distinct()


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether recommendations made from purchases before October came true afterwards.

    For each rank, how many cards were recommended an item and how many bought it
    later, beside simply recommending the most popular items that a card lacks. Only
    cards with purchases before and after count.
    """
    first_scan = read_table(spark, root, "receipt_lines").groupBy("receipt_id").agg((F.min("scanned_at") < F.lit(BACKTEST_START).cast("timestamp")).alias("early"))
    present = _present(spark, root).join(first_scan, "receipt_id").checkpoint()
    cards = _cards(spark, root).join(first_scan, "receipt_id").select("receipt_id", "loyalty_card", "early").checkpoint()
    judged = cards.groupBy("loyalty_card").agg(F.bool_or("early").alias("before"), F.bool_or(~F.col("early")).alias("after")).where("before and after").select("loyalty_card").checkpoint()
    early = present.where("early").drop("early")
    before, after = (_bought(present.drop("early"), cards.where(F.col("early") == when).join(judged, "loyalty_card", "left_semi")).checkpoint() for when in (True, False))

    by_rules = recommend(early, before).select(F.lit("rules").alias("method"), "loyalty_card", "rank", "item")
    popular = _most_popular(early, before, judged).select(F.lit("popular").alias("method"), "loyalty_card", "rank", "item")
    came_true = by_rules.union(popular).join(after.withColumn("came_true", F.lit(True)), ["loyalty_card", "item"], "left")
    counted = came_true.groupBy("method", "rank").agg(F.count("*").alias("n_cards"), F.count("came_true").alias("n_bought"))
    ranks = spark.range(1, N_RECOMMENDED + 1).select(F.explode(F.array(F.lit("rules"), F.lit("popular"))).alias("method"), F.col("id").cast("int").alias("rank"))
    n_cards, n_bought = (F.coalesce(c, F.lit(0)) for c in ("n_cards", "n_bought"))
    return ranks.join(counted, ["method", "rank"], "left").select("method", "rank", n_cards.alias("n_cards"), n_bought.alias("n_bought"), F.try_divide("n_bought", "n_cards").alias("hit_rate"))


def _most_popular(present: DataFrame, bought: DataFrame, cards: DataFrame) -> DataFrame:
    """The three most popular items that each card lacks.

    A card that bought n items lacks three of the n + 3 most popular ones, so it looks
    no further than those.
    """
    counts = present.where("item is not null").groupBy("item").agg(F.count("*").alias("n"))
    ranked = with_global_row_number(counts, [F.desc("n"), F.col("item")], "place").select("item", "place").checkpoint()
    sizes = cards.join(bought.groupBy("loyalty_card").agg(F.count("*").alias("n")), "loyalty_card", "left")
    places = sizes.select("loyalty_card", F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(0)) + N_RECOMMENDED)).alias("place"))
    lacked = places.join(ranked, "place").join(bought, ["loyalty_card", "item"], "left_anti")
    best = Window.partitionBy("loyalty_card").orderBy("place")
    return lacked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= N_RECOMMENDED)


def closed_receipt_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """The shortest complete account of what at least 0.1% of the receipts hold together.

    Only sets that no larger set matches in support; the support of every other set is
    the highest among the returned sets that contain it.
    """
    present = _present(spark, root).checkpoint()
    counts, _, min_count = growth.counts_at_support(present, ["receipt_id"], "item", CLOSED_SUPPORT)
    return growth.closed_itemsets(growth.grow_itemsets(present.where("item is not null"), ["receipt_id"], "item", counts, min_count))


def high_revenue_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Items that bring in at least 0.5% of all revenue where they are bought together."""
    lines = read_table(spark, root, "receipt_lines").select("receipt_id", "line_no", "item_code", "qty", "unit_price_cents").repartition("receipt_id").distinct()
    earned = lines.groupBy("receipt_id", "item_code").agg(F.coalesce(F.sum(F.col("qty") * F.col("unit_price_cents")), F.lit(0)).alias("revenue")).checkpoint()
    total = earned.agg(F.sum("revenue")).first()[0] or 0
    found = revenue.earning_itemsets(earned, "receipt_id", "item_code", "revenue", -(-total // REVENUE_SHARE))
    return found.select("k", "items", F.col("revenue").alias("revenue_cents"), "support")


def department_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Items and whole departments that at least 5% of the receipts hold together.

    A set never holds an item with its own department, which would say nothing.
    """
    dept_of = read_table(spark, root, "products").where("dept is not null").select(F.col("item_code").alias("item"), "dept")
    present = _present(spark, root).checkpoint()
    # A letter in front keeps an item apart from a department of the same name.
    members = present.select("receipt_id", F.concat(F.lit("i"), "item").alias("member")).union(
        present.join(dept_of, "item").select("receipt_id", F.concat(F.lit("d"), "dept")).distinct()).checkpoint()
    counts, _, min_count = growth.counts_at_support(members, ["receipt_id"], "member", DEPARTMENT_SUPPORT)
    found = growth.grow_itemsets(members.where("member is not null"), ["receipt_id"], "member", counts, min_count)

    def named(letter: str):
        return F.transform(F.filter("items", lambda m: m.startswith(letter)), lambda m: F.substr(m, F.lit(2)))

    mixed = found.select("k", named("i").alias("items"), named("d").alias("depts"), "support")
    own = mixed.select("items", "depts", F.explode("items").alias("item")).join(dept_of, "item").where(F.array_contains("depts", F.col("dept")))
    return mixed.join(own, ["items", "depts"], "left_anti").select("k", "items", "depts", "support")


def region_typical_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """What customers of each shop region buy more often than others, beyond chance.

    Tried are all itemsets of at least 1% of all receipts, in every region. A set is
    typical if its chance, times the number of sets and regions tried, is at most 5%.
    """
    shops = read_table(spark, root, "shops").select("shop_id", F.coalesce(region_of(F.col("region")), F.lit(UNKNOWN_REGION)).alias("region"))
    receipts = read_table(spark, root, "receipts").select("receipt_id", "shop_id").join(shops, "shop_id").select("receipt_id", "region")
    present = _present(spark, root).checkpoint()
    baskets = present.select("receipt_id").distinct().join(receipts, "receipt_id", "left").select("receipt_id", F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region")).checkpoint()
    counts, n_all, min_count = growth.counts_at_support(present, ["receipt_id"], "item", REGION_SUPPORT)
    tried = growth.grow_itemsets(present.where("item is not null"), ["receipt_id"], "item", counts, min_count)
    frequent = counts.where(F.col("support") >= min_count).select("item")
    held = present.join(frequent, "item", "left_semi").groupBy("receipt_id").agg(F.array_sort(F.collect_list("item")).alias("held"))
    # Baskets of a region with the same frequent items are looked at once.
    alike = held.join(baskets, "receipt_id").groupBy("region", "held").agg(F.count("*").alias("n"))
    local = growth.itemsets_within(alike, "held", tried).groupBy("region", "items").agg(F.sum("n").alias("support"))
    regions = baskets.groupBy("region").agg(F.count("*").alias("n_txn")).checkpoint()
    # Every set is tried in every region; there are no more regions than shops.
    everywhere = F.broadcast(regions.agg(F.collect_list(F.struct("region", "n_txn")).alias("regions")))
    rows = tried.crossJoin(everywhere).select("k", "items", F.col("support").alias("all"), F.inline("regions")).join(local, ["region", "items"], "left").withColumn("support", F.coalesce("support", F.lit(0)))
    judged = with_chance(rows, F.lit(n_all), "all", "n_txn", "support")
    n_rows = regions.count() * tried.count()
    return judged.select("region", "k", "items", "support", "n_txn", (F.col("all") - F.col("support")).alias("other_support"), (F.lit(n_all) - F.col("n_txn")).alias("other_n_txn"),
                         "p_value", (F.col("p_value") * n_rows <= 0.05).alias("typical"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results

_TX = """tx AS (
    SELECT receipt_id AS txn, coalesce(list(DISTINCT item_code) FILTER (WHERE item_code IS NOT NULL), []::VARCHAR[]) AS items
    FROM receipt_lines GROUP BY receipt_id)"""

PURCHASE_SEQUENCES_SQL = f"""WITH RECURSIVE visits AS (
    SELECT r.loyalty_card AS card, row_number() OVER (PARTITION BY r.loyalty_card ORDER BY r.opened_at, r.receipt_id) AS visit, l.items
    FROM receipts r JOIN (SELECT receipt_id, list(DISTINCT item_code) FILTER (WHERE item_code IS NOT NULL) AS items FROM receipt_lines GROUP BY receipt_id) l
         USING (receipt_id)
    WHERE r.loyalty_card IS NOT NULL),
th AS (SELECT greatest(2, floor(count(DISTINCT card)::REAL::DOUBLE * {SEQUENCE_SUPPORT}::DOUBLE))::BIGINT AS min_count FROM visits),
bought AS (SELECT card, visit, unnest(items) AS item FROM visits),
kept AS (SELECT item FROM bought GROUP BY item HAVING count(DISTINCT card) >= (SELECT min_count FROM th)),
events AS (SELECT card, visit, item FROM bought SEMI JOIN kept USING (item)),
ways(card, items, done) AS (
    SELECT card, [item], visit FROM events
    UNION
    SELECT w.card, list_append(w.items, e.item), e.visit FROM ways w JOIN events e ON e.card = w.card AND e.visit > w.done)
SELECT len(items)::INT AS k, items, count(DISTINCT card)::BIGINT AS support
FROM ways GROUP BY items HAVING count(DISTINCT card) >= (SELECT min_count FROM th)"""

_RULES = """rules AS (
    SELECT z.given AS x, z.item AS y, z.support / x.support AS confidence
    FROM (SELECT item, list_filter(items, lambda i: i <> item) AS given, support
          FROM (SELECT unnest(items) AS item, items, support FROM fis WHERE k > 1)) z
         JOIN fis x ON x.items = z.given)"""


def _recommended_sql(cards: str) -> str:
    """``(card, rank, item, confidence)`` by ``rules`` for the cards and items of a table."""
    return f"""SELECT card, rank, item, confidence FROM (
    SELECT c.card, r.y AS item, max(r.confidence) AS confidence,
           row_number() OVER (PARTITION BY c.card ORDER BY max(r.confidence) DESC, r.y)::INT AS rank
    FROM {cards} c JOIN rules r ON list_has_all(c.items, r.x) AND NOT list_contains(c.items, r.y)
    GROUP BY c.card, r.y) WHERE rank <= {N_RECOMMENDED}"""


LOYALTY_RECOMMENDATIONS_SQL = f"""{grown_itemsets_sql(_TX, RULE_SUPPORT)},
{_RULES},
cards AS (SELECT r.loyalty_card AS card, list_distinct(flatten(list(t.items))) AS items
          FROM receipts r JOIN tx t ON t.txn = r.receipt_id WHERE r.loyalty_card IS NOT NULL GROUP BY r.loyalty_card)
{_recommended_sql("cards")}"""

_EARLY_TX = f"""scans AS (
    SELECT receipt_id AS txn, min(scanned_at) < '{BACKTEST_START}'::TIMESTAMPTZ AS early,
           coalesce(list(DISTINCT item_code) FILTER (WHERE item_code IS NOT NULL), []::VARCHAR[]) AS items
    FROM receipt_lines GROUP BY receipt_id),
tx AS (SELECT txn, items FROM scans WHERE early)"""

RECOMMENDATION_BACKTEST_SQL = f"""{grown_itemsets_sql(_EARLY_TX, RULE_SUPPORT)},
{_RULES},
cards AS (
    SELECT r.loyalty_card AS card, list_distinct(flatten(list(t.items) FILTER (WHERE early))) AS items,
           list_distinct(flatten(list(t.items) FILTER (WHERE NOT early))) AS later
    FROM receipts r JOIN scans t ON t.txn = r.receipt_id WHERE r.loyalty_card IS NOT NULL
    GROUP BY r.loyalty_card HAVING bool_or(early) AND bool_or(NOT early)),
popular AS (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item),
listed AS (
    SELECT 'rules' AS method, card, rank, item FROM ({_recommended_sql("cards")})
    UNION ALL
    SELECT 'popular', card, rank, item FROM (
        SELECT c.card, p.item, row_number() OVER (PARTITION BY c.card ORDER BY p.n DESC, p.item)::INT AS rank
        FROM cards c JOIN popular p ON NOT list_contains(c.items, p.item)) WHERE rank <= {N_RECOMMENDED})
SELECT m.method, s.rank::INT AS rank, count(l.card)::BIGINT AS n_cards, count(*) FILTER (WHERE list_contains(c.later, l.item))::BIGINT AS n_bought,
       CASE WHEN count(l.card) > 0 THEN count(*) FILTER (WHERE list_contains(c.later, l.item)) / count(l.card) END AS hit_rate
FROM (VALUES ('rules'), ('popular')) m(method) CROSS JOIN range(1, {N_RECOMMENDED + 1}) s(rank)
     LEFT JOIN listed l ON l.method = m.method AND l.rank = s.rank LEFT JOIN cards c ON c.card = l.card
GROUP BY m.method, s.rank"""

CLOSED_RECEIPT_ITEMSETS_SQL = f"""{grown_itemsets_sql(_TX, CLOSED_SUPPORT)},
parts AS (SELECT list_filter(items, lambda i: i <> item) AS items, max(support) AS support
          FROM (SELECT unnest(items) AS item, items, support FROM fis WHERE k > 1) GROUP BY 1)
SELECT f.k, f.items, f.support FROM fis f LEFT JOIN parts p ON p.items = f.items AND p.support = f.support WHERE p.items IS NULL"""

HIGH_REVENUE_ITEMSETS_SQL = f"""WITH RECURSIVE lines AS (
    SELECT DISTINCT receipt_id, line_no, item_code, coalesce(qty * unit_price_cents, 0) AS revenue FROM receipt_lines),
total AS (SELECT sum(revenue) AS total FROM lines),
earned AS (SELECT receipt_id AS txn, item_code AS item, sum(revenue) AS revenue FROM lines WHERE item_code IS NOT NULL GROUP BY ALL),
-- Sets can only reach the share if all that their receipts took in, refunds left out, does.
whole AS (SELECT txn, sum(greatest(revenue, 0)) AS whole FROM earned GROUP BY txn),
kept AS (SELECT item FROM earned JOIN whole USING (txn) GROUP BY item HAVING sum(whole) * {REVENUE_SHARE} >= (SELECT total FROM total)),
tx AS (SELECT txn, any_value(whole) AS whole, list(item ORDER BY item) AS items, map_from_entries(list((item, revenue))) AS earned
       FROM earned SEMI JOIN kept USING (item) JOIN whole USING (txn) GROUP BY txn),
sets(k, items, revenue, support) AS (
    SELECT 1, [item], sum(earned[item]), count(*) FROM (SELECT unnest(items) AS item, earned FROM tx) GROUP BY item
    UNION ALL
    SELECT any_value(k) + 1, list_append(items, item), sum(list_sum(list_transform(list_append(items, item), lambda i: earned[i]))), count(*)
    FROM (SELECT s.k, s.items, unnest(t.items) AS item, t.earned, t.whole FROM sets s JOIN tx t ON list_has_all(t.items, s.items))
    WHERE item > items[-1] GROUP BY items, item HAVING count(*) >= 2 AND sum(whole) * {REVENUE_SHARE} >= (SELECT total FROM total))
SELECT k::INT AS k, items, revenue::BIGINT AS revenue_cents, support::BIGINT AS support
FROM sets WHERE support >= 2 AND revenue > 0 AND revenue * {REVENUE_SHARE} >= (SELECT total FROM total)"""

_MEMBERS = """tx AS (
    SELECT receipt_id AS txn, list_distinct(flatten([
               coalesce(list('i' || item_code) FILTER (WHERE item_code IS NOT NULL), []::VARCHAR[]),
               coalesce(list('d' || dept) FILTER (WHERE dept IS NOT NULL), []::VARCHAR[])])) AS items
    FROM receipt_lines LEFT JOIN products USING (item_code) GROUP BY receipt_id)"""

DEPARTMENT_ITEMSETS_SQL = f"""{grown_itemsets_sql(_MEMBERS, DEPARTMENT_SUPPORT)},
depts AS (SELECT map_from_entries(list((item_code, dept))) AS of FROM products WHERE dept IS NOT NULL),
named AS (SELECT k, list_transform(list_filter(items, lambda m: m[1] = 'i'), lambda m: m[2:]) AS items,
                 list_transform(list_filter(items, lambda m: m[1] = 'd'), lambda m: m[2:]) AS depts, support FROM fis)
SELECT k, items, named.depts, support FROM named, depts d
WHERE NOT list_has_any(named.depts, list_filter(list_transform(items, lambda i: d.of[i]), lambda x: x IS NOT NULL))"""
