-- Row count of each extract and whether it holds rows.
SELECT 'craft_products_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       count(*) > 0 AS has_rows FROM craft_products_orders
UNION ALL
SELECT 'source_customers', CAST(count(*) AS BIGINT), count(*) > 0 FROM source_customers
