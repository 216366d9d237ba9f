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
), per_job (job, key_field, measure_field, measure_is_number, f, day) AS (
    SELECT 'stores', 8, 21, net_paid IS NOT NULL, f, day FROM parsed
    UNION ALL SELECT 'items', 3, 11, quantity IS NOT NULL, f, day FROM parsed
    UNION ALL SELECT 'days', 1, 22, with_tax IS NOT NULL, f, day FROM parsed
), outcomes AS (
    SELECT job,
           CASE WHEN array_to_string(f[measure_field:], '') = '' THEN 'short'
                WHEN '' IN (f[1], f[key_field], f[measure_field]) THEN 'empty_field'
                WHEN day IS NULL THEN 'bad_date'
                WHEN day NOT BETWEEN 2451392 AND 2451894 THEN 'out_of_range'
                WHEN NOT measure_is_number THEN 'bad_measure'
                ELSE 'counted' END AS outcome,
           count(*) AS line_count
    FROM per_job
    GROUP BY ALL
)
SELECT job, outcome, coalesce(line_count, 0) AS line_count
FROM (SELECT job, unnest(['short', 'empty_field', 'bad_date', 'out_of_range', 'bad_measure',
                          'counted']) AS outcome
      FROM (SELECT unnest(['stores', 'items', 'days']) AS job))
LEFT JOIN outcomes USING (job, outcome)
