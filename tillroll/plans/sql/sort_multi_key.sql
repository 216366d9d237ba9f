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
), trading AS (
    SELECT ss_store_sk, total, coalesce(floor_space, 0) AS s_floor_space
    FROM totals LEFT JOIN floors USING (ss_store_sk)
    WHERE total > 0
)
SELECT row_number() OVER (ORDER BY s_floor_space DESC, total DESC, ss_store_sk::VARCHAR)
           AS place,
       ss_store_sk, total, s_floor_space
FROM trading
