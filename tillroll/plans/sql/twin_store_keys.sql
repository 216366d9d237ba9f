WITH days AS (
    SELECT ss_store_sk, ss_sold_date_sk AS day, sum(ss_net_paid) AS paid
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
), stores AS (
    SELECT ss_store_sk, count(*) AS trading_days, sum(paid)::DECIMAL(28,2) AS total,
           string_agg(day || ':' || paid, ' ' ORDER BY day) AS history
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT ss_store_sk, trading_days, total,
       min(ss_store_sk) OVER (PARTITION BY history) AS first_key,
       count(*) OVER (PARTITION BY history) AS store_keys
FROM stores
QUALIFY store_keys > 1
