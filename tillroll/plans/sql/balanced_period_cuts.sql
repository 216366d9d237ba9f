WITH placed AS (
    SELECT *, 5 * (rank() OVER (ORDER BY ss_sold_date_sk) - 1) // count(*) OVER () AS period
    FROM store_sales
    WHERE ss_sold_date_sk IS NOT NULL AND ss_net_paid_inc_tax IS NOT NULL
)
SELECT period::INTEGER AS period, min(ss_sold_date_sk) AS first_day,
       max(ss_sold_date_sk) AS last_day, count(*) AS sale_rows,
       sum(ss_net_paid_inc_tax)::DECIMAL(28,2) AS total
FROM placed
GROUP BY ALL
