WITH spellings AS (
    SELECT field_no, split_part(line, '|', field_no + 1) AS spelling, count(*) AS line_count
    FROM (SELECT line, unnest([0, 2, 7]) AS field_no FROM store_sales_text)
    GROUP BY ALL
)
SELECT field_no, spelling, try_cast(spelling AS BIGINT) AS key_value, line_count
FROM spellings
WHERE regexp_full_match(spelling, ' *[+-]?[0-9]+ *') AND key_value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY field_no, key_value) >= 2
