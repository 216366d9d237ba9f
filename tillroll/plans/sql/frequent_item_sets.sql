WITH RECURSIVE held AS (
    SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item
    FROM store_sales
    WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity > 0
), occurrences AS (
    SELECT ticket, [item] AS items FROM held
    UNION ALL
    SELECT ticket, list_append(items, item)
    FROM occurrences JOIN held USING (ticket)
    WHERE item > items[-1] AND len(items) < 5
    QUALIFY 200 * count(*) OVER (PARTITION BY items, item)
            >= (SELECT greatest(200 * 5, count(DISTINCT ticket)) FROM held)
)
SELECT array_to_string(items, ',') AS item_set, len(items)::INTEGER AS set_size, count(*) AS tickets
FROM occurrences
WHERE len(items) > 1
GROUP BY items
