WITH counted AS (
    SELECT f[1] AS ss_sold_date_sk, f[22]::DECIMAL(18,2) AS amount
    FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
    WHERE CASE WHEN f[1] <> '' AND f[22] <> '' THEN f[1]::BIGINT END
          BETWEEN 2451392 AND 2451894
), totals AS (
    SELECT ss_sold_date_sk, sum(amount)::DECIMAL(28,2) AS total FROM counted GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC)::INTEGER AS place,
       max(ss_sold_date_sk) AS ss_sold_date_sk, total
FROM totals
GROUP BY total
QUALIFY place <= 10
