WITH fields AS (
    SELECT unnest(f) AS text, unnest(range(len(f))) AS field_no
    FROM (SELECT string_split(line, '|') AS f FROM store_sales_text)
)
SELECT field_no::INTEGER AS field_no,
       (SELECT count(*) FROM store_sales_text) - count(text) AS absent_lines,
       count(*) FILTER (text = '') AS empty_lines,
       count(*) FILTER (text <> '') AS filled_lines,
       count(DISTINCT nullif(text, '')) AS distinct_values,
       coalesce(max(length(text)), 0)::INTEGER AS max_length
FROM range(23) layout (field_no) LEFT JOIN fields USING (field_no)
GROUP BY field_no
