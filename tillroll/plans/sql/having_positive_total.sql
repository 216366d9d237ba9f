SELECT ss_store_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
FROM store_sales
WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
GROUP BY ALL
HAVING total > 0
