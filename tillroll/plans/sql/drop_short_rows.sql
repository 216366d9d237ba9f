SELECT line_id, line
FROM store_sales_text
WHERE array_to_string(string_split(line, '|')[21:], '') <> ''
