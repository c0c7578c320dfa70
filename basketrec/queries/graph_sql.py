"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.graph` with exact results."""

from basketrec.queries import shared_sql as q
from basketrec.queries.serving_sql import ENTRIES_ABOVE_THRESHOLD

PRODUCT_GROUPS = f"""
WITH RECURSIVE {q.TRAINED},
links AS MATERIALIZED (FROM grid WHERE c >= 2 AND {q.FORMULAS["cos"][0]} > 0.1e0),
reach AS (
    SELECT item_id AS origin, item_id FROM items
    UNION SELECT origin, rec_id FROM reach JOIN links USING (item_id) WHERE origin < rec_id)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY item_id"""

WALK_LISTS = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT item_id, recommended_id AS rec_id, score / sum(score) OVER (PARTITION BY item_id) AS p
    FROM ({ENTRIES_ABOVE_THRESHOLD})),
walks AS (
    SELECT *, 1 AS steps FROM moves
    UNION ALL
    SELECT w.item_id, m.rec_id, w.p * m.p, steps + 1
    FROM walks w JOIN moves m ON m.item_id = w.rec_id WHERE steps < 3),
summed AS (
    SELECT item_id, rec_id, sum(p * pow(0.5e0, steps - 1)) AS score
    FROM walks WHERE item_id <> rec_id GROUP BY ALL)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, rec_id DESC))::INT
       AS rank, rec_id, score
FROM summed QUALIFY rank <= 10"""

CLICK_DEPTHS = f"""
WITH RECURSIVE links AS MATERIALIZED (WITH {q.TRAINED}, {q.serving("pmi")} FROM filled),
sold AS (WITH {q.TRAINED} FROM items),
reached (item_id, depth) USING KEY (item_id) AS (
    (SELECT item_id, 0 FROM sold ORDER BY freq DESC, item_id DESC LIMIT 20)
    UNION ALL
    SELECT DISTINCT recommended_id, depth + 1 FROM reached JOIN links USING (item_id)
    WHERE recommended_id NOT IN (SELECT item_id FROM recurring.reached))
SELECT item_id, depth FROM sold LEFT JOIN reached USING (item_id)"""
