WITH totals AS (
    SELECT CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1
                WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3
                ELSE 4 END AS period,
           ss_store_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
)
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY total DESC)::INTEGER AS place,
       max(ss_store_sk::VARCHAR)::BIGINT AS ss_store_sk, total, period_total
FROM (SELECT *, sum(total) OVER (PARTITION BY period)::DECIMAL(28,2) AS period_total FROM totals)
GROUP BY period, total, period_total
QUALIFY place <= 10
