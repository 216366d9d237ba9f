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
SELECT upload_id, received_at, line_no,
       CASE WHEN f[11] || f[21] || f[22] = '' THEN 'no_measure'
            WHEN f[1] = '' THEN 'no_date'
            WHEN day IS NULL THEN 'bad_date'
            WHEN f[11] <> '' AND quantity IS NULL THEN 'bad_quantity'
            WHEN f[21] <> '' AND net_paid IS NULL THEN 'bad_net_paid'
            WHEN f[22] <> '' AND with_tax IS NULL THEN 'bad_net_paid_inc_tax' END AS reason,
       line
FROM parsed
WHERE reason IS NOT NULL
