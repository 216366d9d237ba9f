WITH sold AS (
    SELECT ss_store_sk, count(*) AS sold_rows, sum(ss_net_paid) AS paid
    FROM store_sales
    GROUP BY ALL
), listed AS (
    SELECT s_store_sk AS ss_store_sk, count(*) AS listed_rows,
           count(DISTINCT s_floor_space) AS sizes
    FROM store
    GROUP BY ALL
)
SELECT ss_store_sk, coalesce(sold_rows, 0) AS sale_rows, coalesce(listed_rows, 0) AS store_rows,
       coalesce(paid, 0)::DECIMAL(28,2) AS total,
       CASE WHEN store_rows = 0 THEN 'unlisted' WHEN sizes = 0 THEN 'no_floor_space'
            WHEN sizes > 1 THEN 'conflict' WHEN sale_rows = 0 THEN 'idle' ELSE 'ok' END AS status
FROM sold FULL JOIN listed USING (ss_store_sk)
WHERE ss_store_sk IS NOT NULL
