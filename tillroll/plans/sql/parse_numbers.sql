WITH fields AS (
    SELECT line_id, string_split(line, '|') AS f,
           f[8] <> '' AND f[21] <> '' AS for_stores,
           f[3] <> '' AND f[11] <> '' AS for_items,
           f[22] <> '' AS for_days
    FROM store_sales_text
)
SELECT line_id, f[1]::BIGINT AS ss_sold_date_sk,
       CASE WHEN for_stores THEN f[21]::DECIMAL(18,2) END AS ss_net_paid,
       CASE WHEN for_items THEN f[11]::INTEGER END AS ss_quantity,
       CASE WHEN for_days THEN f[22]::DECIMAL(18,2) END AS ss_net_paid_inc_tax
FROM fields
WHERE CASE WHEN f[1] <> '' AND (for_stores OR for_items OR for_days) THEN f[1]::BIGINT END
      BETWEEN 2451392 AND 2451894
