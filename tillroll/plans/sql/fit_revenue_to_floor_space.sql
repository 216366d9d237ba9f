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
), fitted AS (
    SELECT *,
           CASE WHEN count(DISTINCT s_floor_space) OVER () = 1 THEN 0
                ELSE regr_slope(ln(total), ln(s_floor_space)) OVER () END AS exponent
    FROM sized
)
SELECT ss_store_sk, s_floor_space, total, exponent,
       exp(avg(ln(total) - exponent * ln(s_floor_space)) OVER () + exponent * ln(s_floor_space))
           AS expected_total,
       total / expected_total AS performance
FROM fitted
