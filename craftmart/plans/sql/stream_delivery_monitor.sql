-- Rows, exact repeats and resent distinct rows per delivery date.
WITH d AS (SELECT *, CAST(delivered_at AS DATE) AS delivery_date FROM craft_products_orders),
t AS (SELECT delivery_date, count(*) AS row_count FROM d GROUP BY delivery_date),
dr AS (SELECT DISTINCT * FROM d),
f AS (SELECT order_id, min(delivered_at) AS first_at FROM craft_products_orders GROUP BY order_id),
r AS (SELECT dr.delivery_date, count(*) AS distinct_rows,
             count(*) FILTER (WHERE dr.delivered_at > f.first_at) AS resent
      FROM dr JOIN f ON f.order_id = dr.order_id GROUP BY dr.delivery_date)
SELECT t.delivery_date, CAST(t.row_count AS BIGINT) AS row_count,
       CAST(t.row_count - r.distinct_rows AS BIGINT) AS exact_repeats,
       CAST(r.resent AS BIGINT) AS resent_rows
FROM t JOIN r ON r.delivery_date = t.delivery_date
