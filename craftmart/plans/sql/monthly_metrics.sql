-- Monthly measures per customer; money is summed in whole cents so rounding
-- is exact: platform fee and average price round halves away from zero.
WITH lines AS (
    SELECT f.customer_id, f.order_status, p.product_price,
           CAST(round(p.product_price * 100) AS HUGEINT) AS cents,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
    JOIN d_customer u ON u.customer_id = f.customer_id
), m AS (
    SELECT customer_id, report_period, sum(product_price) AS money, sum(cents) AS cents, count(*) AS n,
           quantile_cont(days, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM lines GROUP BY customer_id, report_period
)
SELECT m.customer_id, u.customer_name, u.customer_address,
       CAST(u.customer_birthday AS TIMESTAMP) AS customer_birthday, u.customer_email,
       m.report_period,
       CAST(m.money AS DECIMAL(15,2)) AS customer_money,
       CAST(sign(m.cents) * ((abs(m.cents) + 500) // 1000) AS BIGINT) AS platform_money,
       CAST(m.n AS BIGINT) AS count_order,
       CAST(CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n) // (2 * m.n)) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS avg_price_order,
       CAST(round(m.med, 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       CAST(m.count_order_created AS BIGINT) AS count_order_created,
       CAST(m.count_order_in_progress AS BIGINT) AS count_order_in_progress,
       CAST(m.count_order_delivery AS BIGINT) AS count_order_delivery,
       CAST(m.count_order_done AS BIGINT) AS count_order_done,
       CAST(m.count_order_not_done AS BIGINT) AS count_order_not_done
FROM m JOIN d_customer u ON u.customer_id = m.customer_id
