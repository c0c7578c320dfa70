"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.patterns`."""

from basketrec.queries import shared_sql as q

DECAYED_LISTS = f"""
WITH {q.DATED},
weighed AS (
    SELECT a.item_id, b.item_id AS rec_id,
           sum(pow(0.5e0, greatest(epoch_us({q.CUTOFF}) - epoch_us(a.basket_time), 0)
                          // (30 * 86400000000))) AS score
    FROM dated a JOIN dated b USING (order_id) WHERE a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, rec_id DESC))::INT AS rank,
       rec_id, score
FROM weighed WHERE score > 0.1e0 QUALIFY rank <= 5"""

NEXT_ORDER_LISTS = f"""
WITH {q.baskets()},
steps AS (
    SELECT order_id,
           lead(order_id) OVER (PARTITION BY customer_id ORDER BY date_created, order_id) AS next_id
    FROM train_headers SEMI JOIN baskets USING (order_id)
    WHERE customer_id IS NOT NULL AND date_created IS NOT NULL),
counted AS (
    SELECT a.item_id, b.item_id AS rec_id, count(*) AS n
    FROM steps JOIN baskets a USING (order_id) JOIN baskets b ON b.order_id = next_id
    WHERE a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY n DESC, rec_id DESC))::INT AS rank,
       rec_id, n AS n_transitions
FROM counted QUALIFY rank <= 5"""

PAIR_TRENDS = f"""
WITH {q.DATED},
lately AS (
    SELECT *, basket_time >= {q.CUTOFF} - INTERVAL 28 DAY AS is_recent FROM dated
    WHERE basket_time >= {q.CUTOFF} - INTERVAL 56 DAY AND basket_time < {q.CUTOFF}),
counted AS (
    SELECT a.item_id, b.item_id AS rec_id, count(*) FILTER (a.is_recent) AS recent_count,
           count(*) FILTER (NOT a.is_recent) AS prior_count
    FROM lately a JOIN lately b USING (order_id) WHERE a.item_id < b.item_id GROUP BY ALL)
SELECT *,
    ((recent_count + 1) / (SELECT count(DISTINCT order_id) + 1 FROM lately WHERE is_recent))
    / ((prior_count + 1) / (SELECT count(DISTINCT order_id) + 1 FROM lately WHERE NOT is_recent))
    AS growth
FROM counted WHERE recent_count >= 3 OR prior_count >= 3"""

CATEGORY_PAIRS = f"""
WITH baskets AS (
    SELECT DISTINCT 0 AS scope, order_id, category AS item_id
    FROM {q.paid()} JOIN products USING (product_id) WHERE category <> ''),
{q.GRID}
SELECT item_id AS category, rec_id AS other_category, co_count,
       (c * (SELECT count(DISTINCT order_id) FROM {q.paid()})) / (fi * fj + 1e-9) AS lift
FROM grid WHERE c > 0"""

_ITEMSETS = f"""
WITH RECURSIVE {q.baskets()},
held AS (
    SELECT order_id, [item_id] AS item_ids FROM baskets
    QUALIFY count(*) OVER (PARTITION BY item_id) >= 10
    UNION ALL
    SELECT order_id, item_ids || [item_id] FROM held JOIN baskets USING (order_id)
    WHERE item_id > item_ids[-1] QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= 10),
frequent AS (
    SELECT item_ids, len(item_ids)::INT AS n_items, count(*) AS n_baskets,
           count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
    FROM held GROUP BY item_ids)"""

BUNDLES = f"{_ITEMSETS} FROM frequent WHERE n_items > 1"

RULES = f"""
{_ITEMSETS}, parted AS (
    SELECT [x FOR x IN item_ids IF x <> rec_id] AS given_ids, rec_id, n_baskets
    FROM (SELECT *, unnest(item_ids) AS rec_id FROM frequent WHERE n_items > 1))
SELECT p.*, p.n_baskets / given.n_baskets AS confidence, confidence / single.support AS lift
FROM parted p JOIN frequent given ON given.item_ids = given_ids
JOIN frequent single ON single.item_ids = [rec_id]
WHERE confidence > 0.1e0"""

SUBSTITUTES = f"""
WITH led AS (
    SELECT view_id, customer_id, v.product_id AS item_id, p.product_id AS rec_id
    FROM page_views v JOIN {q.paid("test")} p USING (customer_id)
    WHERE date_created > viewed_at AND date_created <= viewed_at + INTERVAL 24 HOUR
    QUALIFY NOT bool_or(item_id = rec_id) OVER (PARTITION BY view_id)),
counted AS (
    SELECT item_id, rec_id, count(DISTINCT customer_id) AS n_customers
    FROM led JOIN products a ON a.product_id = item_id JOIN products b ON b.product_id = rec_id
    WHERE a.category = b.category AND a.category <> '' GROUP BY ALL)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY n_customers DESC, rec_id DESC))::INT rank,
       rec_id, n_customers
FROM counted QUALIFY rank <= 5"""


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


SIGNIFICANT_PAIRS = f"""
WITH {q.TRAINED},
terms AS (
    SELECT *, {_log_choose("fi", "x")} + {_log_choose("n - fi", "fj - x")}
              - {_log_choose("n", "fj")} AS term
    FROM (SELECT *, unnest(range(co_count, least(fi, fj)::BIGINT + 1)) AS x
          FROM grid WHERE c > 0 AND item_id < rec_id)),
tested AS (
    SELECT item_id, rec_id, co_count, fi * fj / n AS expected_count,
           max(top) + ln(sum(exp(term - top))) AS log_p
    FROM (SELECT *, max(term) OVER (PARTITION BY item_id, rec_id) AS top FROM terms) GROUP BY ALL),
passing AS (
    FROM tested QUALIFY log_p <= ln(0.05e0 * row_number() OVER (ORDER BY log_p)
                                    / (SELECT count(*) * (count(*) - 1) / 2 FROM items)))
FROM tested WHERE log_p <= (SELECT max(log_p) FROM passing)"""
