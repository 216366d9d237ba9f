SELECT line_id, f[1]::BIGINT AS ss_sold_date_sk,
       f[8] AS ss_store_sk, f[21]::DECIMAL(18,2) AS ss_net_paid
FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
WHERE CASE WHEN f[1] <> '' AND f[8] <> '' AND f[21] <> '' THEN f[1]::BIGINT END
      BETWEEN 2451392 AND 2451894
