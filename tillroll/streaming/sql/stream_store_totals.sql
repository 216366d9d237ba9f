SELECT f[8] AS ss_store_sk, sum(amount)::DECIMAL(28,2) AS total, count(*) AS line_count
FROM (SELECT string_split(line, '|') AS f, try_cast(trim(f[21]) AS DECIMAL(18,2)) AS amount
      FROM store_sales_text)
WHERE f[8] <> ''
  AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND try_cast(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[21], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND amount IS NOT NULL
GROUP BY ALL
