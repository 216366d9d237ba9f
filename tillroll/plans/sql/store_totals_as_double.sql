WITH counted AS (
    SELECT f[8] AS ss_store_sk, f[21]::DOUBLE AS amount
    FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
    WHERE CASE WHEN f[1] <> '' AND f[8] <> '' AND f[21] <> '' THEN f[1]::BIGINT END
          BETWEEN 2451392 AND 2451894
)
SELECT ss_store_sk, sum(amount) AS total FROM counted GROUP BY ALL
