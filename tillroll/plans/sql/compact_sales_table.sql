-- A month of over 1,000,000 rows may have up to twice as many files as stated here.
WITH dated AS (
    SELECT *, CASE WHEN ss_sold_date_sk BETWEEN 1721426 AND 5373484
                   THEN DATE '1970-01-01' + (ss_sold_date_sk - 2440588)::INTEGER END AS day
    FROM store_sales
)
SELECT coalesce(year(day) * 100 + month(day), 0)::INTEGER AS sale_month, count(*) AS sale_rows,
       sum(ss_quantity)::BIGINT AS quantity, sum(ss_net_paid)::DECIMAL(28,2) AS net_paid,
       sum(ss_net_paid_inc_tax)::DECIMAL(28,2) AS net_paid_inc_tax,
       (count(*) + 999999) // 1000000 AS files
FROM dated GROUP BY 1
