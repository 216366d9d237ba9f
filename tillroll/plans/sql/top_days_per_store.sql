WITH totals AS (
    SELECT ss_store_sk, ss_sold_date_sk, sum(ss_net_paid_inc_tax)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL
      AND ss_net_paid_inc_tax IS NOT NULL
    GROUP BY ALL
)
SELECT ss_store_sk,
       row_number() OVER (PARTITION BY ss_store_sk ORDER BY total DESC)::INTEGER AS place,
       max(ss_sold_date_sk::VARCHAR)::BIGINT AS ss_sold_date_sk, total
FROM totals
GROUP BY ss_store_sk, total
QUALIFY place <= 10
