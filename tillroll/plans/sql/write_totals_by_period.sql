WITH counted AS (
    SELECT f[1]::BIGINT AS day, f[1] AS ss_sold_date_sk, f[22]::DECIMAL(18,2) AS amount
    FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
    WHERE CASE WHEN f[1] <> '' AND f[22] <> '' THEN f[1]::BIGINT END
          BETWEEN 2451392 AND 2451894
)
SELECT CASE WHEN day < 2451485 THEN 0 WHEN day < 2451547 THEN 1
            WHEN day < 2451759 THEN 2 WHEN day < 2451851 THEN 3
            ELSE 4 END AS period,
       ss_sold_date_sk, sum(amount)::DECIMAL(28,2) AS total
FROM counted
GROUP BY ALL
