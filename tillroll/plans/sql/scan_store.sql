SELECT nullif(f[1], '') AS s_store_sk,
       nullif(f[2], '') AS s_store_id,
       nullif(f[3], '') AS s_rec_start_date,
       nullif(f[4], '') AS s_rec_end_date,
       nullif(f[5], '') AS s_closed_date_sk,
       nullif(f[6], '') AS s_store_name,
       nullif(f[7], '') AS s_number_employees,
       nullif(f[8], '') AS s_floor_space
FROM (SELECT line_id, string_split(line, '|') AS f FROM store_text
      WHERE trim(line, ' ') <> '')
