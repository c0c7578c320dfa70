"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.lists`."""

from basketrec.queries import shared_sql as q

_ROWS = "SELECT item_id, rank, rec_id, score FROM lists"
_COSINE = q.lists(q.only("cos"))

COOCCURRENCE_LISTS = f"WITH {q.TRAINED}, {q.lists(q.only('co'))} {_ROWS}"
COSINE_LISTS = f"WITH {q.TRAINED}, {_COSINE} {_ROWS}"
GENERALIZED_COSINE_LISTS = f"WITH {q.TRAINED}, {q.lists(q.only('gc'))} {_ROWS}"
LIFT_LISTS = f"WITH {q.TRAINED}, {q.lists(q.only('lift'))} {_ROWS}"
PMI_LISTS = f"WITH {q.TRAINED}, {q.lists(q.only('pmi'))} {_ROWS}"
HYBRID_LISTS = f"WITH {q.TRAINED}, {q.lists(q.only('hybrid'))} {_ROWS}"

CONFIDENT_LISTS = f"""
WITH {q.TRAINED}, {q.lists({"gc": ("c / (fi + 1e-9)", "0")}, k=3, gate=0.5)} {_ROWS}"""

JACCARD_LISTS = f"""
WITH {q.TRAINED}, {q.lists({"jaccard": ("c / (fi + fj - c)", "0")}, k=10)} {_ROWS}"""

_IN_STOCK = "rec_id IN (SELECT product_id FROM products WHERE stock_status = 'instock')"
IN_STOCK_LISTS = (
    f"WITH {q.TRAINED}, {q.lists(q.only('cos'), eligible=_IN_STOCK)} {_ROWS}"
)

COUNTRY_LISTS = f"""
WITH baskets AS (
    SELECT DISTINCT coalesce(nullif(country, ''), 'unknown') AS scope, order_id, product_id item_id
    FROM {q.paid()} JOIN train_headers USING (order_id)),
{q.GRID}, {_COSINE}
SELECT scope AS country, item_id, rank, rec_id, score FROM lists"""

SESSION_LISTS = f"""
WITH seen AS (
    SELECT *, viewed_at > lag(viewed_at) OVER (PARTITION BY visitor ORDER BY viewed_at)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM page_views WHERE visitor IS NOT NULL AND product_id IS NOT NULL AND viewed_at IS NOT NULL),
baskets AS (
    SELECT DISTINCT 0 AS scope, product_id AS item_id, visitor || '/' ||
           count(*) FILTER (after_pause) OVER (PARTITION BY visitor ORDER BY viewed_at) AS order_id
    FROM seen),
{q.GRID}, {_COSINE} {_ROWS}"""
