WITH requests (request_no, k, first_day, last_day) AS (
    VALUES (1, 10, 2451392, 2451894), (2, 5, 2451485, 2451546), (3, 1000000, 2451500, 2451758),
           (4, 3, 2451851, 2451851), (5, 0, 2451392, 2451894), (6, 10, 2451894, 2451392)
), totals AS (
    SELECT request_no, k, ss_store_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales JOIN requests ON ss_sold_date_sk BETWEEN first_day AND last_day
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
)
SELECT request_no,
       row_number() OVER (PARTITION BY request_no ORDER BY total DESC)::INTEGER AS place,
       max(ss_store_sk::VARCHAR)::BIGINT AS ss_store_sk, total
FROM totals
GROUP BY request_no, total
QUALIFY place <= max(k)
