"""Common table expressions (CTEs) shared by this package's DuckDB reference queries.

For simplicity, they score all item pairs by brute force, which is only practical for small
datasets. They share no code with the Spark operators they validate.
"""

from __future__ import annotations

CUTOFF = "TIMESTAMP '2026-02-06 11:22:08'"

# (ranking score, stored score) expressions per model, over the columns of ``grid``.
_COSINE = "c / sqrt(fi + 1e-9) / sqrt(fj + 1e-9)"
_GENERALIZED_COSINE = "c / pow(fi + 1e-9, 0.95e0) / pow(fj + 1e-9, 1 - 0.95e0)"
_SYMMETRIC_GENERALIZED_COSINE = "c / pow(fi + 1e-9, 0.95e0) / pow(fj + 1e-9, 0.95e0)"
_LIFT = "(c * n) / (fi * fj + 1e-9)"
_PMI = "ln((c / n + 1e-9) / ((fi / n) * (fj / n) + 1e-9))"
FORMULAS = {
    "co": ("c", "c"),
    "cos": (_COSINE, _COSINE),
    "gc": (_GENERALIZED_COSINE, _SYMMETRIC_GENERALIZED_COSINE),
    "lift": (_LIFT, _LIFT),
    "pmi": (f"if(c = 0, 0, {_PMI})", f"greatest({_PMI}, 0)"),
    "hybrid": (
        f"0.8e0 * ({_GENERALIZED_COSINE}) + (1 - 0.8e0) * (fj / fmax)",
        f"0.8e0 * ({_SYMMETRIC_GENERALIZED_COSINE}) + (1 - 0.8e0) * (fj / (fmax + 1e-9))",
    ),
}
MODELS = str(list(FORMULAS))

METRIC_AGGREGATES = """count(n_hits) AS n_cases,
    avg(n_hits / truth_size) AS recall_at_k,
    avg((n_hits > 0)::DOUBLE) AS hit_rate_at_k,
    avg(n_hits / k) AS precision_at_k,
    avg(precision_sum / truth_size) AS map_at_k"""


def only(*model_names: str) -> dict[str, tuple[str, str]]:
    """Return the scoring formulas for the given built-in models."""
    return {name: FORMULAS[name] for name in model_names}


def hybrid_score(alpha: float, lam: float) -> str:
    """Build the hybrid ranking score expression for the given parameters."""
    similarity = f"c / pow(fi + 1e-9, {alpha}e0) / pow(fj + 1e-9, 1 - {alpha}e0)"
    return f"{lam}e0 * ({similarity}) + (1 - {lam}e0) * (fj / fmax)"


def paid(source: str = "train", statuses: str = "'wc-processing'") -> str:
    """Build a subquery for the valid rows of ``<source>_lines`` with the given order statuses."""
    return f"""(
    SELECT l.* REPLACE (coalesce(h.customer_id, l.customer_id) AS customer_id), h.status
    FROM {source}_lines l JOIN {source}_headers h ON l.order_id = h.order_id
    WHERE h.status IN ({statuses}) AND l.product_id IS NOT NULL AND l.product_qty > 0)"""


def baskets(source: str = "train") -> str:
    """Build the ``baskets`` CTE with all orders in a single scope."""
    return f"""baskets AS (
    SELECT DISTINCT 0 AS scope, order_id, product_id AS item_id FROM {paid(source)})"""


DATED = f"""dated AS (
    SELECT DISTINCT order_id, product_id AS item_id,
           min(date_created) OVER (PARTITION BY order_id) AS basket_time
    FROM {paid()} QUALIFY basket_time IS NOT NULL)"""

# CTEs over ``baskets``: ``items``, ``pairs`` (co-purchased, both directions), ``grid`` (all pairs).
GRID = """items AS (SELECT scope, item_id, count(*) AS freq FROM baskets GROUP BY ALL),
totals AS (
    SELECT scope, count(DISTINCT order_id)::DOUBLE AS n, max(freq)::DOUBLE AS fmax
    FROM baskets JOIN items USING (scope, item_id) GROUP BY ALL),
pairs AS (
    SELECT scope, a.item_id, b.item_id AS rec_id, count(*) AS co_count
    FROM baskets a JOIN baskets b USING (scope, order_id)
    WHERE a.item_id <> b.item_id GROUP BY ALL),
grid AS (
    SELECT *, coalesce(co_count, 0)::DOUBLE AS c
    FROM (SELECT scope, i.item_id, j.item_id AS rec_id, i.freq::DOUBLE AS fi, j.freq::DOUBLE AS fj
          FROM items i JOIN items j USING (scope) WHERE i.item_id <> j.item_id)
    JOIN totals USING (scope) LEFT JOIN pairs USING (scope, item_id, rec_id))"""

TRAINED = f"{baskets()}, {GRID}"


def lists(
    formulas: dict[str, tuple[str, str]],
    k: int = 5,
    gate: float = 0.1,
    eligible: str = "true",
) -> str:
    """Build the ``scored`` (pair scores) and ``lists`` (top k per item) CTEs from ``grid``."""
    scored_sql = " UNION ALL ".join(
        f"""SELECT scope, '{name}' AS model, item_id, rec_id, c, ({ranking_expr})::DOUBLE AS score,
                   ({stored_expr})::FLOAT::DOUBLE AS stored_score FROM grid"""
        for name, (ranking_expr, stored_expr) in formulas.items()
    )
    return f"""scored AS ({scored_sql}),
lists AS (
    SELECT *, (row_number() OVER seed)::INT AS rank FROM scored WHERE {eligible}
    WINDOW seed AS (PARTITION BY scope, model, item_id ORDER BY score DESC, rec_id DESC)
    QUALIFY rank <= {k} AND first_value(score) OVER seed > {gate}e0)"""


def build_serving_ctes(
    formulas: dict[str, tuple[str, str]], entries_table: str = "lists"
) -> str:
    """Build ``masses``, ``kept``, ``filled`` and ``served`` from ``scored`` and ranked entries."""
    return f"""masses AS (
    SELECT model, rec_id, coalesce(sum(stored_score), 0) AS mass,
           row_number() OVER (PARTITION BY model ORDER BY mass DESC, rec_id DESC) AS fill_order
    FROM (SELECT unnest({list(formulas)}) AS model, item_id AS rec_id FROM items)
    LEFT JOIN scored USING (model, rec_id) GROUP BY model, rec_id),
kept AS (SELECT * FROM {entries_table} WHERE stored_score > 0.1e0),
fills AS (
    SELECT * FROM (SELECT DISTINCT model, item_id FROM {entries_table}) JOIN masses USING (model)
    ANTI JOIN kept USING (model, item_id, rec_id) WHERE item_id <> rec_id),
filled AS (
    SELECT model, item_id, rec_id AS recommended_id,
           (row_number() OVER (PARTITION BY model, item_id ORDER BY is_fill, rank))::INT rank_item,
           score, is_fill
    FROM (SELECT model, item_id, rec_id, rank, stored_score AS score, false AS is_fill FROM kept
          UNION ALL SELECT model, item_id, rec_id, fill_order, mass, true FROM fills)
    QUALIFY rank_item <= 5),
served AS (
    SELECT * REPLACE (printf('%.6f', score)::DOUBLE AS score)
    FROM (FROM filled UNION ALL
          SELECT model, -1, rec_id, fill_order::INT, mass, true
          FROM masses WHERE fill_order <= 5))"""


def serving(*model_names: str) -> str:
    """Build the CTEs that derive ``served`` from ``grid`` for the given built-in models."""
    return f"{lists(only(*model_names))}, {build_serving_ctes(only(*model_names))}"


def build_export_query(source: str = "train") -> str:
    """Build a complete query for the co-occurrence model's serving rows."""
    return f"""WITH {baskets(source)}, {GRID}, {serving("co")}
SELECT item_id, recommended_id, rank_item, score FROM served"""


# ``held_out``: the test baskets for both evaluation slices.
HELD_OUT = f"""held_out AS (
    SELECT 0 AS scope, 'all' AS slice, order_id, product_id AS item_id FROM {paid("test")}
    UNION SELECT 0, 'since', order_id, product_id FROM {paid("test")}
    WHERE date_created >= {CUTOFF})"""


def build_outcome_ctes(entries_table: str = "lists", lengths: str = "[5]") -> str:
    """Build ``cases`` from ``held_out``, and ``outcomes`` for cases that have recommendations."""
    return f"""cases AS (
    SELECT *, (count(*) OVER (PARTITION BY scope, slice, order_id) - 1)::INT AS truth_size
    FROM held_out QUALIFY truth_size > 0),
offers AS (
    SELECT c.*, e.model, e.k, e.rank, t.item_id IS NOT NULL AND e.rec_id <> c.item_id AS is_hit
    FROM cases c JOIN (SELECT *, unnest({lengths}) AS k FROM {entries_table}) e USING (scope, item_id)
    LEFT JOIN held_out t ON t.scope = c.scope AND t.slice = c.slice AND t.order_id = c.order_id
                        AND t.item_id = e.rec_id
    WHERE e.rank <= e.k),
outcomes AS (
    SELECT scope, slice, order_id, item_id, model, k, truth_size,
           sum(is_hit::INT)::INT AS n_hits, min(rank) FILTER (is_hit) AS first_hit_rank,
           sum(if(is_hit, hits_so_far / rank, 0)) AS precision_sum
    FROM (SELECT *, sum(is_hit::INT) OVER (PARTITION BY scope, slice, order_id, item_id, model, k
                                           ORDER BY rank) AS hits_so_far FROM offers)
    GROUP BY ALL)"""


def _build_merge_cte(table: str, change_log: str, merge_key: str) -> str:
    return f"""merged_{table} AS (
    SELECT DISTINCT * FROM train_{table} WHERE {merge_key} NOT IN (SELECT {merge_key} FROM {change_log})
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (change_id, op, changed_at, arrived_at) FROM {change_log}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY {merge_key}) AND op <> 'delete')"""


# ``merged_lines`` and ``merged_headers``: the training tables with their change logs applied.
MERGED = f"""{_build_merge_cte("lines", "line_changes", "order_item_id")},
{_build_merge_cte("headers", "header_changes", "order_id")}"""

# ``curated``: the curated links, deduplicated and ranked per item.
CURATED = """curated AS (
    SELECT item_id, rec_id,
           row_number() OVER (PARTITION BY item_id ORDER BY slot NULLS LAST, link_id) AS rank
    FROM (FROM curated_links WHERE item_id IS NOT NULL AND rec_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY item_id, rec_id
                                     ORDER BY slot NULLS LAST, link_id) = 1))"""

# ``answers``: deduplicated page views joined to the recommendations served for them.
RESPONSES = f"""shown_lists AS (
    SELECT item_id, list(recommended_id ORDER BY rank_item) AS ids
    FROM ({build_export_query()}) GROUP BY ALL),
answers AS (
    SELECT v.*, ids IS NULL AS is_fallback,
           coalesce(ids, (SELECT ids FROM shown_lists WHERE item_id = -1), []) AS rec_ids
    FROM (SELECT DISTINCT * FROM page_views) v LEFT JOIN shown_lists ON item_id = product_id)"""
