WITH counted AS (
    SELECT * EXCLUDE (received_at)
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
)
SELECT *
FROM (SELECT ss_store_sk, count(*) AS sale_rows, sum(ss_net_paid)::DECIMAL(28,2) AS total
      FROM counted
      GROUP BY ALL)
JOIN (SELECT ss_store_sk, count(*) AS distinct_sales,
             sum(ss_net_paid)::DECIMAL(28,2) AS distinct_total
      FROM (SELECT DISTINCT * FROM counted)
      GROUP BY ALL) USING (ss_store_sk)
