WITH windows AS (
    SELECT ss_store_sk, ss_net_paid,
           (ss_sold_date_sk - 2440588) * 24 + ss_sold_time_sk // 3600 - unnest([0, 1, 2]) AS hours
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_time_sk BETWEEN 0 AND 86399
      AND ss_sold_date_sk - 2440588 BETWEEN 0 AND DATE '2999-12-31' - DATE '1970-01-01'
)
SELECT ss_store_sk, TIMESTAMP '1970-01-01' + to_hours(hours) AS window_start,
       count(*) AS sale_rows, sum(ss_net_paid)::DECIMAL(28,2) AS total
FROM windows
GROUP BY ALL
