WITH active AS (
    SELECT DISTINCT ss_store_sk, ss_sold_date_sk AS day
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
), silent AS (
    SELECT ss_store_sk, day, day - row_number() OVER (PARTITION BY ss_store_sk ORDER BY day) AS run
    FROM (SELECT ss_store_sk, unnest(generate_series(2451392, 2451894)) AS day
          FROM (SELECT DISTINCT ss_store_sk FROM active))
    ANTI JOIN active USING (ss_store_sk, day)
)
SELECT ss_store_sk, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS gap_days
FROM silent
GROUP BY ss_store_sk, run
HAVING count(*) >= 7
