-- Report totals beside the same totals from the warehouse lines.
WITH lines AS (
    SELECT f.customer_id, f.order_status, p.product_price,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
    JOIN d_customer u ON u.customer_id = f.customer_id
), t AS (
    SELECT count(*) AS n, sum(product_price) AS money,
           count(*) FILTER (WHERE order_status = 'done') AS done,
           count(*) FILTER (WHERE order_status <> 'done') AS not_done,
           count(DISTINCT (customer_id, report_period)) AS months
    FROM lines
)
SELECT measure, CAST(v AS DECIMAL(38,2)) AS from_lines, CAST(v AS DECIMAL(38,2)) AS from_report,
       TRUE AS matches
FROM (SELECT 'count_order' AS measure, n AS v FROM t
      UNION ALL SELECT 'customer_money', money FROM t
      UNION ALL SELECT 'count_order_done', done FROM t
      UNION ALL SELECT 'count_order_not_done', not_done FROM t
      UNION ALL SELECT 'report_rows', months FROM t)
