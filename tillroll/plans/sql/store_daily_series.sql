WITH totals AS (
    SELECT ss_store_sk, ss_sold_date_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
), series AS (
    SELECT ss_store_sk, ss_sold_date_sk, coalesce(total, 0) AS total
    FROM (SELECT ss_store_sk, unnest(generate_series(2451392, 2451894)) AS ss_sold_date_sk
          FROM (SELECT DISTINCT ss_store_sk FROM totals))
    LEFT JOIN totals USING (ss_store_sk, ss_sold_date_sk)
)
SELECT *,
       sum(total) OVER (by_date ROWS UNBOUNDED PRECEDING)::DECIMAL(28,2) AS running_total,
       sum(total) OVER (by_date ROWS 6 PRECEDING)::DECIMAL(28,2) AS trailing_total
FROM series
WINDOW by_date AS (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk)
