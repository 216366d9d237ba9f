WITH counted AS (
    SELECT f[8] AS ss_store_sk, f[21]::DECIMAL(18,2) AS amount
    FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
    WHERE CASE WHEN f[1] <> '' AND f[8] <> '' AND f[21] <> '' THEN f[1]::BIGINT END
          BETWEEN 2451392 AND 2451894
), totals AS (
    SELECT ss_store_sk, sum(amount)::DECIMAL(28,2) AS total FROM counted GROUP BY ALL
), floors AS (
    SELECT f[1] AS ss_store_sk, max(f[8]::BIGINT) AS floor_space
    FROM (SELECT string_split(line, '|') AS f FROM store_text)
    WHERE f[1] <> '' AND f[8] <> ''
    GROUP BY ALL
)
SELECT ss_store_sk, coalesce(total, 0) AS total, coalesce(floor_space, 0) AS s_floor_space
FROM totals FULL JOIN floors USING (ss_store_sk)
