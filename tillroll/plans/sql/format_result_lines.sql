WITH totals AS (
    SELECT ss_store_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
), floors AS (
    SELECT s_store_sk AS ss_store_sk, max(s_floor_space) AS floor_space
    FROM store
    WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
    GROUP BY ALL
)
SELECT ss_store_sk,
       concat_ws(chr(9), ss_store_sk, coalesce(total, 0), coalesce(floor_space, 0)) AS line
FROM totals FULL JOIN floors USING (ss_store_sk)
