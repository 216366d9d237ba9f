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
), sized AS (
    SELECT ss_store_sk, total, floor_space AS s_floor_space
    FROM totals JOIN floors USING (ss_store_sk)
    WHERE total > 0 AND floor_space > 0
)
SELECT ss_store_sk, row_number() OVER (ORDER BY per_unit DESC, ss_store_sk::VARCHAR) AS place,
       total, s_floor_space, per_unit
FROM (SELECT *, (total * 100)::HUGEINT / (s_floor_space::HUGEINT * 100) AS per_unit FROM sized)
