WITH registered AS (
    SELECT s_store_sk::VARCHAR AS ss_store_sk, max(s_floor_space) AS in_register
    FROM store
    WHERE s_store_sk IS NOT NULL
    GROUP BY ALL
), exported AS (
    SELECT f[1] AS ss_store_sk, max(try_cast(f[8] AS BIGINT)) AS in_export
    FROM (SELECT string_split(line, '|') AS f FROM store_text)
    WHERE f[1] <> '' AND regexp_full_match(f[8], ' *[+-]?[0-9]+ *')
    GROUP BY ALL
)
SELECT ss_store_sk, in_register, in_export
FROM registered FULL JOIN exported USING (ss_store_sk)
WHERE in_register IS DISTINCT FROM in_export
