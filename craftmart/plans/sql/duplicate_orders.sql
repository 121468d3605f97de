-- Order rows whose (craftsman, product, order, customer) ids occur more than once.
SELECT o.*, CAST(count(*) OVER (PARTITION BY craftsman_id, product_id, order_id, customer_id) AS BIGINT)
       AS duplicate_count
FROM craft_products_orders o
QUALIFY duplicate_count > 1
ORDER BY craftsman_id, product_id, order_id
