"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.serving`."""

from basketrec.queries import shared_sql as q

_ALL_MODEL_CTES = f"WITH {q.TRAINED}, {q.serving(*q.FORMULAS)}"

STORED_SCORES = f"""
{_ALL_MODEL_CTES} SELECT model, item_id, rec_id, stored_score::FLOAT AS score FROM scored WHERE c > 0"""

LINK_SCORES = f"""
{_ALL_MODEL_CTES}, asked AS (
    SELECT DISTINCT unnest({q.MODELS}) AS model, item_id, rec_id
    FROM curated_links WHERE item_id IS NOT NULL AND rec_id IS NOT NULL)
SELECT model, item_id, rec_id,
       if(item_id = rec_id AND item_id IN (SELECT item_id FROM items), 0, stored_score)::FLOAT score
FROM asked LEFT JOIN scored USING (model, item_id, rec_id)"""

SCORE_MASS = f"{_ALL_MODEL_CTES} FROM masses"

ENTRIES_ABOVE_THRESHOLD = f"""
WITH {q.TRAINED}, {q.serving("cos")}
SELECT item_id, rec_id AS recommended_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY rank))::INT AS rank_item,
       stored_score AS score
FROM kept"""

BACKFILLED_LISTS = (
    f"WITH {q.TRAINED}, {q.serving('gc')} SELECT * EXCLUDE (model) FROM filled"
)

COLD_START_LISTS = (
    f"{_ALL_MODEL_CTES} SELECT * EXCLUDE (is_fill) FROM served WHERE item_id = -1"
)

SERVING_ROWS = f"{_ALL_MODEL_CTES} SELECT * EXCLUDE (is_fill) FROM served"

_RANKING_FORMULAS = {
    name: (ranking_expr, ranking_expr)
    for name, (ranking_expr, _) in q.only("gc", "hybrid").items()
}
ROWS_BY_RANKING_SCORE = f"""
WITH {q.TRAINED}, {q.lists(_RANKING_FORMULAS)}, {q.build_serving_ctes(_RANKING_FORMULAS)} FROM served"""

SERVED_LINKS = f"""
WITH {q.TRAINED}, {q.lists(q.only("cos"))}, {q.CURATED},
entries AS (
    SELECT 'cos' AS model, item_id, rec_id, rank, stored_score
    FROM curated SEMI JOIN items USING (item_id) LEFT JOIN scored USING (item_id, rec_id)),
{q.build_serving_ctes(q.only("cos"), "entries")}
SELECT * EXCLUDE (model) FROM filled"""


def _build_voting_query(group_key: str, lines_sql: str, entries_sql: str) -> str:
    return f"""
WITH held AS (
    SELECT DISTINCT {group_key}, product_id AS item_id FROM {lines_sql} WHERE {group_key} IS NOT NULL),
votes AS (
    SELECT {group_key}, rec_id, sum(score) AS score, count(*) AS n_votes
    FROM held JOIN ({entries_sql}) USING (item_id)
    ANTI JOIN (SELECT {group_key}, item_id AS rec_id FROM held) USING ({group_key}, rec_id) GROUP BY ALL)
SELECT {group_key},
       (row_number() OVER (PARTITION BY {group_key} ORDER BY score DESC, rec_id DESC))::INT AS rank,
       rec_id, score, n_votes
FROM votes QUALIFY rank <= 5"""


CART_SUGGESTIONS = _build_voting_query(
    "order_id",
    q.paid("test", "'wc-pending', 'wc-checkout-draft'"),
    f"WITH {q.TRAINED}, {q.lists(q.only('co'))} FROM lists WHERE score > 0",
)

CUSTOMER_SUGGESTIONS = _build_voting_query(
    "customer_id",
    q.paid(),
    f"SELECT *, recommended_id AS rec_id FROM ({ENTRIES_ABOVE_THRESHOLD})",
)

CATEGORY_BEST_SELLERS = f"""
WITH {q.TRAINED}
SELECT seed.product_id AS item_id,
       (row_number() OVER (PARTITION BY seed.product_id
                           ORDER BY freq DESC, other.product_id DESC))::INT AS rank,
       other.product_id AS rec_id, freq
FROM products seed JOIN products other USING (category)
JOIN items ON items.item_id = other.product_id
WHERE category <> '' AND seed.product_id <> other.product_id
  AND seed.product_id NOT IN (SELECT item_id FROM pairs)
QUALIFY rank <= 5"""
