WITH counted AS (
    SELECT f[8] AS store_key, f[21] AS value
    FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
    WHERE CASE WHEN f[1] <> '' AND f[8] <> '' AND f[21] <> '' THEN f[1]::BIGINT END
          BETWEEN 2451392 AND 2451894
)
SELECT store_key, 'Sales' AS source, value FROM counted
UNION ALL
SELECT f[1], 'Store', f[8]
FROM (SELECT string_split(line, '|') AS f FROM store_text)
WHERE f[1] <> '' AND f[8] <> ''
