"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.evaluation`."""

from basketrec.queries import shared_sql as q

_LISTS = f"WITH {q.TRAINED}, {q.lists(q.FORMULAS)}"
_OUTCOMES = f"{_LISTS}, {q.HELD_OUT}, {q.build_outcome_ctes()}"
_HOLDOUT_OUTCOMES = "(FROM outcomes WHERE slice = 'since')"
_MODEL = f"unnest({q.MODELS}) AS model"
_SLICES = "(SELECT unnest(['all', 'since']) AS slice)"

CASES = f"""
WITH {q.baskets("test")}
SELECT order_id, a.item_id, list(b.item_id ORDER BY b.item_id) AS truth, count(*)::INT truth_size
FROM baskets a JOIN baskets b USING (order_id) WHERE a.item_id <> b.item_id GROUP BY ALL"""

MATCHES = f"""
WITH {q.TRAINED}, {q.lists(q.only("co"))}, {q.HELD_OUT}, {q.build_outcome_ctes()}
SELECT order_id, item_id, truth_size, n_hits, first_hit_rank, n_hits / truth_size AS recall_at_k,
       n_hits / k AS precision_at_k, precision_sum / truth_size AS average_precision
FROM outcomes WHERE slice = 'all'"""


def _build_truth_size_query(metric: str) -> str:
    return f"""{_OUTCOMES} SELECT model, truth_size, n_cases, {metric}
FROM (SELECT model, truth_size, {q.METRIC_AGGREGATES} FROM {_HOLDOUT_OUTCOMES} GROUP BY ALL)"""


HIT_RATE_BY_TRUTH_SIZE = _build_truth_size_query("hit_rate_at_k")
RECALL_BY_TRUTH_SIZE = _build_truth_size_query("recall_at_k")
PRECISION_BY_TRUTH_SIZE = _build_truth_size_query("precision_at_k")
MAP_BY_TRUTH_SIZE = _build_truth_size_query("map_at_k")

METRIC_INTERVALS = f"""
{_OUTCOMES}, per_order AS (
    UNPIVOT (SELECT model, order_id, {q.METRIC_AGGREGATES} FROM {_HOLDOUT_OUTCOMES} GROUP BY ALL)
    ON recall_at_k, hit_rate_at_k, precision_at_k, map_at_k INTO NAME metric VALUE own_mean),
centred AS (
    SELECT *, sum(own_mean * n_cases) OVER cell / sum(n_cases) OVER cell AS mean
    FROM per_order WINDOW cell AS (PARTITION BY model, metric)),
cells AS (
    SELECT {_MODEL}, metric
    FROM (SELECT unnest(['recall_at_k', 'hit_rate_at_k', 'precision_at_k', 'map_at_k']) AS metric))
SELECT *, mean - 1.96e0 * std_error AS low, mean + 1.96e0 * std_error AS high
FROM (SELECT model, metric, count(order_id) AS n_orders, max(mean) AS mean,
             sqrt(sum(pow((own_mean - mean) * n_cases, 2))) / sum(n_cases) AS std_error
      FROM cells LEFT JOIN centred USING (model, metric) GROUP BY ALL)"""

UNCOVERED_ITEMS = f"""
{_LISTS}, bought AS (
    SELECT 'train' AS source, item_id FROM items
    UNION SELECT 'test', product_id FROM {q.paid("test")})
SELECT model, source, item_id,
       100 * avg((rank IS NULL)::INT) OVER (PARTITION BY model, source) AS percent_without
FROM (SELECT {_MODEL}, * FROM bought) LEFT JOIN (FROM lists WHERE rank = 1) USING (model, item_id)
QUALIFY rank IS NULL"""

_LENGTHS = "[1, 3, 5, 10, 20]"
METRICS_BY_LENGTH = f"""
WITH {q.TRAINED}, {q.lists(q.FORMULAS, k=20)}, {q.HELD_OUT}, {q.build_outcome_ctes(lengths=_LENGTHS)}
SELECT model, k, {q.METRIC_AGGREGATES}
FROM (SELECT {_MODEL}, k FROM (SELECT unnest({_LENGTHS}) AS k))
LEFT JOIN {_HOLDOUT_OUTCOMES} USING (model, k) GROUP BY ALL"""

METRICS_BY_BAND = f"""
{_OUTCOMES}, banded AS (
    SELECT {_MODEL}, slice, order_id, item_id,
           coalesce(pow(10, length(freq::VARCHAR) - 1), 0)::BIGINT AS band
    FROM cases LEFT JOIN items USING (item_id) WHERE slice = 'all')
SELECT model, band, count(*) AS n_all_cases, {q.METRIC_AGGREGATES}
FROM banded LEFT JOIN outcomes USING (model, slice, order_id, item_id) GROUP BY ALL"""

# Seeds without recommendations get a placeholder that never matches, so their cases still count.
SERVED_METRICS = f"""
WITH {q.TRAINED}, {q.serving(*q.FORMULAS)}, {q.HELD_OUT},
pages AS (
    SELECT model, item_id, if(rank_item IS NULL, -1, item_id) AS list_id
    FROM (SELECT DISTINCT {_MODEL}, item_id FROM held_out)
    LEFT JOIN (FROM served WHERE rank_item = 1) USING (model, item_id)),
shown AS (
    SELECT 0 AS scope, p.model, p.item_id, coalesce(rank_item, 1) AS rank, recommended_id AS rec_id
    FROM pages p LEFT JOIN served s ON s.model = p.model AND s.item_id = p.list_id),
{q.build_outcome_ctes("shown")}
SELECT model, slice, count(*) FILTER (list_id = -1) AS n_cold_cases, {q.METRIC_AGGREGATES}
FROM (SELECT {_MODEL}, slice FROM {_SLICES})
LEFT JOIN (FROM outcomes JOIN pages USING (model, item_id)) USING (model, slice) GROUP BY ALL"""

BASELINE_METRICS = f"""
WITH {q.TRAINED}, {q.CURATED}, {q.HELD_OUT},
shown AS (
    SELECT 0 AS scope, 'best_sellers' AS model, seed.item_id, other.item_id AS rec_id,
           row_number() OVER (PARTITION BY seed.item_id ORDER BY freq DESC, rec_id DESC) AS rank
    FROM (SELECT DISTINCT scope, item_id FROM held_out) seed
    LEFT JOIN items other ON other.scope = seed.scope AND other.item_id <> seed.item_id
    UNION ALL SELECT 0, 'curated', item_id, rec_id, rank FROM curated),
{q.build_outcome_ctes("(FROM shown WHERE rank <= 5)")}
SELECT model AS baseline, slice, {q.METRIC_AGGREGATES}
FROM (SELECT unnest(['best_sellers', 'curated']) AS model, slice FROM {_SLICES})
LEFT JOIN outcomes USING (model, slice) GROUP BY ALL"""

QUARTERLY_METRICS = f"""
WITH {q.DATED},
held_out AS (
    SELECT date_trunc('quarter', basket_time)::DATE AS scope, 'all' AS slice, order_id, item_id
    FROM dated),
baskets AS (
    SELECT scope, order_id, item_id
    FROM dated JOIN (SELECT DISTINCT scope FROM held_out) ON basket_time < scope),
{q.GRID}, {q.lists(q.FORMULAS)}, {q.build_outcome_ctes()}
SELECT scope AS quarter_start, model, n::BIGINT AS n_train_baskets, {q.METRIC_AGGREGATES}
FROM (SELECT {_MODEL}, * FROM totals) LEFT JOIN outcomes USING (scope, model) GROUP BY ALL"""

FOLD_METRICS = f"""
WITH held_out AS (
    SELECT DISTINCT (order_id % 5)::INT AS scope, 'all' AS slice, order_id, product_id AS item_id
    FROM {q.paid()}),
folds AS (SELECT unnest([0, 1, 2, 3, 4]) AS scope),
baskets AS (SELECT f.scope, order_id, item_id FROM held_out h JOIN folds f ON f.scope <> h.scope),
{q.GRID}, {q.lists(q.FORMULAS)}, {q.build_outcome_ctes()}
SELECT scope AS fold, model, {q.METRIC_AGGREGATES}
FROM (SELECT {_MODEL}, scope FROM folds) LEFT JOIN outcomes USING (scope, model) GROUP BY ALL"""

_SETTINGS = {
    f"{alpha}/{lam}": (q.hybrid_score(alpha, lam), "0")
    for alpha in (0.5, 0.75, 0.95, 1)
    for lam in (0.7, 0.8, 1)
}
HYBRID_SETTINGS = f"""
WITH {q.TRAINED}, {q.lists(_SETTINGS)}, {q.HELD_OUT}, {q.build_outcome_ctes()}
SELECT *, row_number() OVER (ORDER BY round(map_at_k, 9) DESC NULLS LAST, alpha, lam) = 1 AS is_best
FROM (SELECT split_part(model, '/', 1)::DOUBLE AS alpha, split_part(model, '/', 2)::DOUBLE AS lam,
             {q.METRIC_AGGREGATES}
      FROM (SELECT unnest({list(_SETTINGS)}) AS model) LEFT JOIN {_HOLDOUT_OUTCOMES} USING (model)
      GROUP BY ALL)"""

METRICS_BY_THRESHOLD = f"""
WITH {q.TRAINED}, {q.lists(q.FORMULAS, gate=0)}, {q.HELD_OUT}, {q.build_outcome_ctes()},
gates AS (
    SELECT {_MODEL}, min_score
    FROM (SELECT unnest([0e0, 0.05e0, 0.1e0, 0.2e0, 0.5e0, 2e0]) AS min_score)),
passed AS (
    SELECT g.*, item_id
    FROM gates g LEFT JOIN lists l ON l.model = g.model AND rank = 1 AND score > min_score)
SELECT model, min_score, count(DISTINCT item_id) AS n_seeds,
       count(DISTINCT item_id) / nullif((SELECT count(*) FROM items), 0) AS coverage, {q.METRIC_AGGREGATES}
FROM passed LEFT JOIN {_HOLDOUT_OUTCOMES} USING (model, item_id) GROUP BY model, min_score"""

LIST_AGREEMENT = f"""
{_LISTS},
packed AS (SELECT model, item_id, list(rec_id ORDER BY rank) AS ids FROM lists GROUP BY ALL),
compared AS (
    SELECT a.model AS model_a, b.model AS model_b, a.ids AS x, b.ids AS y
    FROM packed a JOIN packed b USING (item_id))
SELECT model_a, model_b, count(x) AS n_seeds, count(*) FILTER (x[1] = y[1]) AS n_same_first,
       count(*) FILTER (x = y) AS n_same_list,
       avg(len(list_intersect(x, y)) / len(list_distinct(x || y))) AS mean_overlap
FROM (SELECT model AS model_a, unnest({q.MODELS}) AS model_b FROM (SELECT {_MODEL}))
LEFT JOIN compared USING (model_a, model_b) WHERE model_a < model_b GROUP BY ALL"""

EXPOSURE = f"""
WITH {q.TRAINED}, {q.serving(*q.FORMULAS)},
exposures AS (
    SELECT model, recommended_id, count(item_id) AS x
    FROM (SELECT model, rec_id AS recommended_id FROM masses)
    LEFT JOIN (FROM served WHERE item_id <> -1) USING (model, recommended_id) GROUP BY ALL),
differences AS (
    SELECT model, sum(abs(a.x - b.x)) AS spread
    FROM exposures a JOIN exposures b USING (model) GROUP BY ALL)
SELECT model, count(x) AS n_items, count(*) FILTER (x > 0) AS n_shown,
       max(x) / nullif(sum(x), 0) AS top_share,
       max(spread) / nullif(2 * count(x) * sum(x), 0) AS gini
FROM (SELECT {_MODEL}) LEFT JOIN exposures USING (model) LEFT JOIN differences USING (model)
GROUP BY ALL"""

CONVERSIONS = f"""
WITH {q.RESPONSES},
shown AS (
    SELECT *, unnest(rec_ids) AS rec_id, generate_subscripts(rec_ids, 1)::INT AS rank_item
    FROM answers
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND viewed_at IS NOT NULL),
judged AS (
    SELECT *, EXISTS (
        FROM {q.paid("test")} p
        WHERE p.customer_id = s.customer_id AND p.product_id = s.rec_id
          AND p.date_created > s.viewed_at AND p.date_created <= s.viewed_at + INTERVAL 24 HOUR
    ) AS converted FROM shown s)
SELECT is_fallback, rank_item, count(*) AS n_shown, count(*) FILTER (converted) AS n_converted,
       avg(converted::INT) AS conversion_rate
FROM judged GROUP BY ALL"""

CART_COMPLETION = f"""
WITH {q.TRAINED}, {q.lists(q.only("co"))}, {q.HELD_OUT},
later AS (FROM held_out WHERE slice = 'since'),
carts AS (
    SELECT order_id, h.item_id AS hidden, c.item_id
    FROM later h JOIN later c USING (order_id) WHERE h.item_id <> c.item_id),
ranked AS (
    SELECT order_id, hidden, rec_id,
           row_number() OVER (PARTITION BY order_id, hidden ORDER BY sum(score) DESC, rec_id DESC) r
    FROM carts JOIN lists USING (item_id)
    ANTI JOIN (SELECT order_id, hidden, item_id rec_id FROM carts) USING (order_id, hidden, rec_id)
    WHERE score > 0 GROUP BY order_id, hidden, rec_id),
answers AS (
    SELECT order_id, hidden, true AS is_answered, min(r) FILTER (rec_id = hidden AND r <= 5) AS hit
    FROM ranked GROUP BY ALL)
SELECT cart_size, count(*) AS n_cases, count(is_answered) AS n_answered, count(hit) AS n_hits,
       n_hits / n_cases AS hit_rate_at_k, coalesce(sum(1 / hit), 0) / n_cases AS mrr_at_k
FROM (SELECT order_id, hidden, count(*)::INT AS cart_size FROM carts GROUP BY ALL)
LEFT JOIN answers USING (order_id, hidden) GROUP BY cart_size"""
