"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.baskets`."""

from basketrec.queries import shared_sql as q

_EXTRACT = """SELECT DISTINCT order_id, product_id, product_qty AS prod_qty, customer_id,
                date_created AS dt, status"""

VALID_LINES = """
FROM train_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_qty > 0"""

PAID_LINES = f"FROM {q.paid()}"

ORDER_LINES = f"{_EXTRACT} FROM {q.paid()}"

HOLDOUT_LINES = f"{_EXTRACT} FROM {q.paid('test')} WHERE date_created >= {q.CUTOFF}"

BASKET_ITEMS = f"WITH {q.baskets()} SELECT order_id, item_id FROM baskets"

PAIR_COUNTS = f"WITH {q.TRAINED} SELECT item_id, rec_id, co_count FROM pairs"

ITEM_FREQUENCY = f"""
WITH {q.TRAINED}
SELECT item_id, freq, freq / n AS support, freq / fmax AS popularity
FROM items JOIN totals USING (scope)"""

ITEM_POPULARITY = f"""
SELECT item_id, popularity, row_number() OVER (ORDER BY freq DESC, item_id DESC) AS sales_rank
FROM ({ITEM_FREQUENCY})"""

SIZE_PROFILE = f"""
WITH {q.baskets()},
sizes AS (
    SELECT basket_size, count(*) AS n_baskets, n_baskets * basket_size * (basket_size - 1) n_pairs
    FROM (SELECT count(*)::INT AS basket_size FROM baskets GROUP BY order_id) GROUP BY basket_size)
SELECT *, sum(n_pairs) OVER (ORDER BY basket_size DESC) / nullif(sum(n_pairs) OVER (), 0)
          AS pair_share_at_least
FROM sizes"""

ATTACHED_REVENUE = f"""
WITH {q.TRAINED},
best AS (
    FROM pairs JOIN items USING (scope, item_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY co_count DESC, rec_id DESC) <= 5)
SELECT item_id, rec_id, co_count, co_count / freq AS attach_rate,
       sum(if(product_net_revenue::VARCHAR !~ '-?(nan|inf)', product_net_revenue, 0)) AS revenue
FROM best JOIN baskets b USING (item_id)
JOIN (SELECT DISTINCT * FROM {q.paid()}) l ON l.order_id = b.order_id AND product_id = rec_id
GROUP BY ALL"""

HOLDOUT_OVERLAP = f"""
WITH {q.baskets()}, {q.HELD_OUT},
trained AS (SELECT order_id, list_sort(list(item_id)) AS was FROM baskets GROUP BY ALL),
tested AS (
    FROM (SELECT slice, order_id, list_sort(list(item_id)) AS ids FROM held_out GROUP BY ALL)
    LEFT JOIN trained USING (order_id))
SELECT slice, count(DISTINCT order_id) AS n_baskets,
       count(DISTINCT order_id) FILTER (was IS NOT NULL) AS n_shared_orders,
       count(DISTINCT order_id) FILTER (was = ids) AS n_identical,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT item_id) FILTER (item_id NOT IN (SELECT item_id FROM baskets)) n_unseen_items
FROM (SELECT unnest(['all', 'since']) AS slice)
LEFT JOIN (SELECT *, unnest(ids) AS item_id FROM tested) USING (slice) GROUP BY slice"""
