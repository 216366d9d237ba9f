WITH delays AS (
    SELECT ss_store_sk, received_at::DATE - DATE '1970-01-01' + 2440588 AS received_on,
           try_cast(received_on::HUGEINT - ss_sold_date_sk AS BIGINT) AS delay
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND delay IS NOT NULL
)
SELECT ss_store_sk, count(*) AS sale_rows,
       count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 2) AS late_rows,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS median_days,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_days,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_days,
       max(delay) AS max_days
FROM delays
GROUP BY ss_store_sk
