WITH RECURSIVE totals AS (
    SELECT ss_store_sk, ss_sold_date_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT 0 AS iteration, ss_store_sk, ss_sold_date_sk, total, 1::DOUBLE AS strength
    FROM totals
    WHERE total > 0
    UNION ALL
    SELECT iteration + 1, ss_store_sk, ss_sold_date_sk, total,
           sum(total) OVER per_store / sum(factor) OVER per_store
    FROM (SELECT *, sum(total) OVER per_day / sum(strength) OVER per_day AS factor
          FROM fitted
          WINDOW per_day AS (PARTITION BY ss_sold_date_sk))
    WHERE iteration < 20
    WINDOW per_store AS (PARTITION BY ss_store_sk)
)
SELECT ss_store_sk, count(*) AS trading_days, sum(total)::DECIMAL(28,2) AS total,
       max(strength) / avg(max(strength)) OVER () AS strength
FROM fitted
WHERE iteration = 20
GROUP BY ss_store_sk
