WITH lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY upload_id ORDER BY received_at) AS delivery_no
    FROM store_sales_uploads
), present AS (
    SELECT upload_id, delivery_no, line FROM lines
), previous AS (
    SELECT upload_id, delivery_no + 1 AS delivery_no, line FROM lines
), added AS (
    SELECT upload_id, delivery_no, count(*) AS n
    FROM (FROM present EXCEPT ALL FROM previous)
    GROUP BY ALL
), removed AS (
    SELECT upload_id, delivery_no, count(*) AS n
    FROM (FROM previous EXCEPT ALL FROM present)
    GROUP BY ALL
)
SELECT upload_id, delivery_no, received_at, count(*) AS line_count,
       coalesce(added.n, 0) AS lines_added, coalesce(removed.n, 0) AS lines_removed
FROM lines
LEFT JOIN added USING (upload_id, delivery_no)
LEFT JOIN removed USING (upload_id, delivery_no)
WHERE delivery_no > 1
GROUP BY ALL
