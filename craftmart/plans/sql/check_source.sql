-- Row counts, rows in repeated key groups and birthday extremes of both extracts.
WITH o AS (SELECT count(*) AS n, max(craftsman_birthday) AS hi, min(craftsman_birthday) AS lo
           FROM craft_products_orders),
     od AS (SELECT coalesce(sum(k) FILTER (WHERE k > 1), 0) AS d FROM (
            SELECT count(*) AS k FROM craft_products_orders
            GROUP BY craftsman_id, product_id, order_id, customer_id)),
     c AS (SELECT count(*) AS n, max(customer_birthday) AS hi, min(customer_birthday) AS lo
           FROM source_customers),
     cd AS (SELECT coalesce(sum(k) FILTER (WHERE k > 1), 0) AS d FROM (
            SELECT count(*) AS k FROM source_customers
            GROUP BY customer_id, customer_email, customer_name, customer_birthday))
SELECT 'row_count' AS "check", 'craft_products_orders' AS table_name, CAST(n AS VARCHAR) AS value FROM o
UNION ALL SELECT 'duplicate_rows', 'craft_products_orders', CAST(d AS VARCHAR) FROM od
UNION ALL SELECT 'max_birthday', 'craft_products_orders', strftime(hi, '%Y-%m-%d') FROM o
UNION ALL SELECT 'min_birthday', 'craft_products_orders', strftime(lo, '%Y-%m-%d') FROM o
UNION ALL SELECT 'row_count', 'source_customers', CAST(n AS VARCHAR) FROM c
UNION ALL SELECT 'duplicate_rows', 'source_customers', CAST(d AS VARCHAR) FROM cd
UNION ALL SELECT 'max_birthday', 'source_customers', strftime(hi, '%Y-%m-%d') FROM c
UNION ALL SELECT 'min_birthday', 'source_customers', strftime(lo, '%Y-%m-%d') FROM c
