"""DuckDB reference SQL for the queries in :mod:`basketrec.queries.intake`."""

from basketrec.queries import shared_sql as q

_LINE_GAPS = "order_id IS NULL OR product_id IS NULL OR product_qty IS NULL OR date_created IS NULL"

TABLE_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{source}_{table}' AS table_name, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(*) FILTER ({null_predicate}) AS n_incomplete, count(*) - count(other_id) AS n_unmatched,
       min(date_created) AS first_created, max(date_created) AS last_created
FROM {source}_{table}
LEFT JOIN (SELECT DISTINCT order_id AS other_id FROM {source}_{join_table}) ON other_id = order_id"""
    for source in ("train", "test")
    for table, join_table, null_predicate in (
        ("lines", "headers", _LINE_GAPS),
        ("headers", "lines", "status IS NULL"),
    )
)

REJECTED_LINES = """
SELECT order_item_id, l.order_id, product_id, product_qty,
       CASE WHEN l.order_id IS NULL THEN 'no_order_id'
            WHEN product_id IS NULL THEN 'no_product_id'
            WHEN coalesce(product_qty, 0) <= 0 THEN 'bad_quantity'
            WHEN h.order_id IS NULL THEN 'no_header'
            WHEN status IS DISTINCT FROM 'wc-processing' THEN 'other_status' END AS reason,
       count(*) AS n_copies
FROM train_lines l LEFT JOIN train_headers h ON l.order_id = h.order_id
WHERE reason IS NOT NULL GROUP BY ALL"""

PARSED_DUMP = r"""
WITH fields AS (
    SELECT row_id, string_split(raw_text, chr(9)) AS f,
           [if(regexp_full_match(x, '-?[0-9]+'), x, NULL) FOR x IN f] AS digits
    FROM line_dump),
typed AS (
    SELECT row_id, f, try_cast(digits[1] AS BIGINT) AS order_id,
           try_cast(digits[2] AS BIGINT) AS product_id, try_cast(digits[3] AS INT) AS product_qty,
           try_cast(digits[4] AS BIGINT) AS customer_id,
           try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS moment,
           if(year(moment) BETWEEN 1 AND 9999 AND moment::VARCHAR = f[5], moment, NULL) date_created
    FROM fields),
judged AS (
    SELECT * EXCLUDE (f, moment),
           CASE WHEN len(f) IS DISTINCT FROM 5 THEN 'field_count'
                WHEN order_id IS NULL AND f[1] <> '\N' OR product_id IS NULL AND f[2] <> '\N'
                  OR product_qty IS NULL AND f[3] <> '\N' OR customer_id IS NULL AND f[4] <> '\N'
                THEN 'bad_number'
                WHEN date_created IS NULL AND f[5] NOT IN ('\N', '0000-00-00 00:00:00')
                THEN 'bad_date' END AS error
    FROM typed)
FROM judged WHERE error IS NULL
UNION ALL BY NAME SELECT row_id, error FROM judged WHERE error IS NOT NULL"""

MERGED_LINES = f"""
WITH {q.MERGED}
SELECT l.* EXCLUDE (product_net_revenue), h.order_id IS NOT NULL AS has_header, h.status
FROM merged_lines l LEFT JOIN merged_headers h ON l.order_id = h.order_id"""

CHANGED_PAIR_COUNTS = f"""
WITH {q.MERGED},
earlier AS (WITH {q.TRAINED} FROM pairs),
later AS (WITH {q.baskets("merged")}, {q.GRID} FROM pairs)
SELECT item_id, rec_id, coalesce(earlier.co_count, 0) AS old_count,
       coalesce(later.co_count, 0) AS new_count
FROM earlier FULL JOIN later USING (item_id, rec_id)
WHERE item_id < rec_id AND old_count <> new_count"""

SERVING_CHANGES = f"""
WITH {q.MERGED}, a AS ({q.build_export_query()}), b AS ({q.build_export_query("merged")})
SELECT item_id, rank_item,
       CASE WHEN a.score IS NULL THEN 'insert' WHEN b.score IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       a.recommended_id AS old_recommended_id, a.score AS old_score,
       b.recommended_id AS new_recommended_id, b.score AS new_score
FROM a FULL JOIN b USING (item_id, rank_item)
WHERE a.recommended_id IS DISTINCT FROM b.recommended_id OR a.score IS DISTINCT FROM b.score"""
