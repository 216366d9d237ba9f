WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
                THEN try_cast(f[1] AS BIGINT) END AS day,
           CASE WHEN regexp_full_match(f[11], ' *[+-]?[0-9]+ *')
                THEN try_cast(f[11] AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(f[21], amount_form)
                THEN try_cast(trim(f[21]) AS DECIMAL(18,2)) END AS net_paid,
           CASE WHEN regexp_full_match(f[22], amount_form)
                THEN try_cast(trim(f[22]) AS DECIMAL(18,2)) END AS with_tax
    FROM (SELECT *, string_split(line || repeat('|', 22), '|') AS f,
                 ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS amount_form
          FROM store_sales_uploads)
)
SELECT upload_id, line_no, day AS ss_sold_date_sk, nullif(f[3], '') AS ss_item_sk,
       nullif(f[8], '') AS ss_store_sk, nullif(f[10], '') AS ss_ticket_number,
       quantity AS ss_quantity, net_paid AS ss_net_paid, with_tax AS ss_net_paid_inc_tax
FROM parsed
JOIN (SELECT upload_id, max(received_at) AS received_at FROM store_sales_uploads GROUP BY ALL)
     USING (upload_id, received_at)
WHERE day IS NOT NULL AND f[11] || f[21] || f[22] <> ''
  AND (f[11] = '' OR quantity IS NOT NULL)
  AND (f[21] = '' OR net_paid IS NOT NULL)
  AND (f[22] = '' OR with_tax IS NOT NULL)
