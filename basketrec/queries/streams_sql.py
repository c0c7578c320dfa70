"""DuckDB reference SQL for the final results of :mod:`basketrec.queries.streams`."""

from basketrec.queries import baskets_sql
from basketrec.queries import shared_sql as q

ORDER_LINES = baskets_sql.ORDER_LINES

PAIR_COUNTS = f"FROM ({baskets_sql.PAIR_COUNTS}) WHERE item_id < rec_id"

BEST_SELLERS = f"""
WITH counted AS (
    SELECT date_created::DATE - age AS window_start, product_id AS item_id,
           count(DISTINCT order_id) AS freq
    FROM (SELECT *, unnest(range(7))::INT AS age FROM {q.paid()} WHERE date_created IS NOT NULL)
    GROUP BY ALL)
SELECT window_start, (row_number() OVER chart)::INT AS rank, item_id, freq,
       freq / first_value(freq) OVER chart AS popularity
FROM counted WINDOW chart AS (PARTITION BY window_start ORDER BY freq DESC, item_id DESC)
QUALIFY rank <= 5"""

DAILY_METRICS = f"""
WITH {q.TRAINED}, {q.lists(q.only("co"))}, {q.HELD_OUT}, {q.build_outcome_ctes()},
order_days AS (
    SELECT order_id, min(date_created)::DATE AS order_day FROM {q.paid("test")} GROUP BY ALL)
SELECT order_day, count(*) - count(n_hits) AS n_skipped, {q.METRIC_AGGREGATES}
FROM cases JOIN order_days USING (order_id)
LEFT JOIN outcomes USING (slice, order_id, item_id, truth_size)
WHERE slice = 'all' AND order_day IS NOT NULL GROUP BY ALL"""

REFRESHED_ROWS = f"WITH {q.MERGED} FROM ({q.build_export_query('merged')})"

VIEW_RESPONSES = (
    f"WITH {q.RESPONSES} SELECT view_id, product_id, rec_ids, is_fallback FROM answers"
)
