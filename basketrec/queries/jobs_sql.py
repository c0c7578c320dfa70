"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.jobs`."""

from basketrec.queries import shared_sql as q

_LIST_ROWS = "SELECT model, item_id, rank, rec_id, score FROM lists"

ALL_LISTS = f"WITH {q.TRAINED}, {q.lists(q.FORMULAS)} {_LIST_ROWS}"

LISTS_AFTER_RETRAINING = f"""
WITH {q.TRAINED}, {q.lists(q.FORMULAS | {"hybrid": (q.hybrid_score(1, 0.7), "0")})}
{_LIST_ROWS} WHERE model <> 'hybrid' OR rank <= 3"""

LIST_ARRAYS = f"""
SELECT model, item_id, list(rec_id ORDER BY rank) AS rec_ids FROM ({ALL_LISTS}) GROUP BY ALL"""

CATALOGS = f"""
WITH {q.TRAINED}, {q.serving(*q.FORMULAS)}
SELECT model, rec_id,
       if(model = 'hybrid', (1 - 0.8e0) * (freq / (fmax + 1e-9)), 0)::FLOAT AS background, mass
FROM masses JOIN items ON item_id = rec_id JOIN totals USING (scope)"""

_GC_MILD_FORMULAS = tuple(
    formula.replace("0.95", "0.75") for formula in q.FORMULAS["gc"]
)
VARIANT_LISTS = (
    f"WITH {q.TRAINED}, {q.lists({'gc_mild': _GC_MILD_FORMULAS})} {_LIST_ROWS}"
)

MODEL_METRICS = f"""
WITH {q.TRAINED}, {q.lists(q.FORMULAS)}, {q.HELD_OUT}, {q.build_outcome_ctes()}
SELECT model, slice, {q.METRIC_AGGREGATES}
FROM (SELECT *, unnest(['all', 'since']) AS slice FROM (SELECT unnest({q.MODELS}) AS model))
LEFT JOIN outcomes USING (model, slice) GROUP BY ALL"""

EXPORTED_ROWS = q.build_export_query()

# Detect NaN by casting to text: DuckDB evaluates isnan from Parquet statistics, which omit NaN.
MAPPED_SOURCE_ROWS = f"""
WITH mapped_lines AS (
    SELECT l_orderkey AS order_id, l_partkey AS product_id, l_quantity AS product_qty,
           NULL AS customer_id
    FROM lineitem WHERE l_partkey <> -1 AND l_quantity::VARCHAR NOT LIKE '%nan'),
mapped_headers AS (
    SELECT o_orderkey AS order_id, NULL AS customer_id, 'wc-processing' AS status
    FROM orders WHERE o_orderstatus = 'P')
FROM ({q.build_export_query("mapped")})"""

PUBLISHED_COSINE_ROWS = f"""
WITH {q.TRAINED}, {q.serving("cos")}
SELECT item_id, recommended_id, rank_item, score::FLOAT AS score FROM served"""

BEST_MODEL_ROWS = f"""
WITH best AS (
    FROM ({MODEL_METRICS}) WHERE slice = 'since'
    ORDER BY round(map_at_k, 9) DESC NULLS LAST, list_position({q.MODELS}, model) LIMIT 1),
{q.TRAINED}, {q.serving(*q.FORMULAS)}
SELECT model, item_id, recommended_id, rank_item, score, map_at_k
FROM served JOIN best USING (model)"""

REFRESH_OUTPUT_COUNTS = f"""
WITH sizes AS (
    SELECT model, count(DISTINCT item_id) AS seeds, count(*) AS entries
    FROM ({ALL_LISTS}) GROUP BY ALL)
SELECT model, coalesce(seeds, 0) AS n_seeds, coalesce(entries, 0) AS n_list_rows,
       (SELECT count(DISTINCT product_id) FROM {q.paid()}) AS n_catalog_items, n_cases,
       if(model = 'co', (SELECT count(*) FROM ({EXPORTED_ROWS})), 0) AS n_exported_rows
FROM ({MODEL_METRICS}) LEFT JOIN sizes USING (model) WHERE slice = 'all'"""

_SMOOTHED = {
    name: tuple(formula.replace("1e-9", "1e-6") for formula in formulas)
    for name, formulas in q.only("cos", "pmi", "hybrid").items()
}
TRAINING_REPORT = f"""
WITH {q.TRAINED}, {q.lists(_SMOOTHED)},
alone AS (FROM items ANTI JOIN pairs USING (item_id))
SELECT model, count(DISTINCT item_id) AS n_seeds, avg(score) AS mean_score,
       avg(stored_score) AS mean_stored_score,
       (SELECT count(DISTINCT (order_id, product_id, product_qty, customer_id, date_created))
        FROM {q.paid()}) AS n_lines,
       (SELECT count(*) FROM items) AS n_items,
       (SELECT 100 * count(*) / nullif((SELECT count(*) FROM items), 0) FROM alone) percent_without,
       (SELECT coalesce(min(item_id, 20), []) FROM alone) AS example_ids
FROM (SELECT unnest({list(_SMOOTHED)}) AS model) LEFT JOIN lists USING (model) GROUP BY model"""


def _build_publish_attempt_ctes(candidate: str, live_table: str) -> str:
    """Build ``<candidate>_turn`` (validation result) and ``<candidate>_live`` (new live items)."""
    return f"""{candidate}_lists AS (
    SELECT item_id,
           item_id IS NULL OR bool_or(recommended_id IS NULL OR recommended_id = item_id)
           OR count(DISTINCT recommended_id) < count(*)
           OR list(rank_item ORDER BY rank_item) IS DISTINCT FROM range(1, count(*) + 1) AS is_bad
    FROM {candidate} GROUP BY item_id),
{candidate}_turn AS (
    SELECT *, n_bad_lists = 0 AND has_fallback
              AND 10 * n_lost <= (SELECT count(DISTINCT item_id) FROM {live_table}) AS accepted
    FROM (SELECT '{candidate}' AS candidate, count(*) AS n_lists, count(*) FILTER (is_bad) n_bad_lists,
                 count(*) FILTER (item_id = -1) > 0 AS has_fallback,
                 (SELECT count(DISTINCT item_id) FROM {live_table}
                  ANTI JOIN {candidate} USING (item_id)) AS n_lost
          FROM {candidate}_lists)),
{candidate}_live AS (
    SELECT item_id FROM {candidate} WHERE (SELECT accepted FROM {candidate}_turn)
    UNION ALL SELECT item_id FROM {live_table} WHERE NOT (SELECT accepted FROM {candidate}_turn))"""


PUBLISH_ATTEMPTS = f"""
WITH {q.MERGED},
live AS MATERIALIZED ({q.build_export_query()}),
curated AS (SELECT item_id, rec_id AS recommended_id, slot AS rank_item FROM curated_links),
merged AS MATERIALIZED ({q.build_export_query("merged")}),
recent AS MATERIALIZED ({q.build_export_query("test")}),
{_build_publish_attempt_ctes("curated", "live")}, {_build_publish_attempt_ctes("merged", "curated_live")}, {_build_publish_attempt_ctes("recent", "merged_live")}
SELECT *, (SELECT count(*) FROM curated_live) AS n_live_rows FROM curated_turn
UNION ALL SELECT *, (SELECT count(*) FROM merged_live) FROM merged_turn
UNION ALL SELECT *, (SELECT count(*) FROM recent_live) FROM recent_turn"""
