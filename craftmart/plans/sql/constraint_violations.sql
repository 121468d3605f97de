-- Required-column NULLs and repeated ids in both extracts, one row per rule.
SELECT 'craft_products_orders' AS table_name, 'not_null:order_id' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:order_created_date' AS rule, CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:craftsman_id' AS rule, CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:craftsman_name' AS rule, CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:craftsman_address' AS rule, CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:craftsman_birthday' AS rule, CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:craftsman_email' AS rule, CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:product_id' AS rule, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:product_name' AS rule, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:product_description' AS rule, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:product_type' AS rule, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:product_price' AS rule, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:customer_id' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'not_null:delivered_at' AS rule, CAST(count(*) FILTER (WHERE delivered_at IS NULL) AS BIGINT) AS violations FROM craft_products_orders
UNION ALL
SELECT 'craft_products_orders', 'unique:order_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT order_id, count(*) AS n FROM craft_products_orders GROUP BY order_id)
UNION ALL
SELECT 'source_customers' AS table_name, 'not_null:customer_id' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM source_customers
UNION ALL
SELECT 'source_customers' AS table_name, 'not_null:customer_name' AS rule, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS violations FROM source_customers
UNION ALL
SELECT 'source_customers' AS table_name, 'not_null:customer_address' AS rule, CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS violations FROM source_customers
UNION ALL
SELECT 'source_customers' AS table_name, 'not_null:customer_birthday' AS rule, CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS violations FROM source_customers
UNION ALL
SELECT 'source_customers' AS table_name, 'not_null:customer_email' AS rule, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS violations FROM source_customers
UNION ALL
SELECT 'source_customers' AS table_name, 'not_null:delivered_at' AS rule, CAST(count(*) FILTER (WHERE delivered_at IS NULL) AS BIGINT) AS violations FROM source_customers
UNION ALL
SELECT 'source_customers', 'unique:customer_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT customer_id, count(*) AS n FROM source_customers GROUP BY customer_id)
