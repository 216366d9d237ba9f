-- The way through daily totals changes nothing: this is the plain item ranking.
WITH counted AS (
    SELECT f[3] AS ss_item_sk, f[11]::INTEGER AS quantity
    FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
    WHERE CASE WHEN f[1] <> '' AND f[3] <> '' AND f[11] <> '' THEN f[1]::BIGINT END
          BETWEEN 2451392 AND 2451894
), totals AS (
    SELECT ss_item_sk, sum(quantity)::BIGINT AS total FROM counted GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC)::INTEGER AS place,
       max(ss_item_sk) AS ss_item_sk, total
FROM totals
GROUP BY total
QUALIFY place <= 10
