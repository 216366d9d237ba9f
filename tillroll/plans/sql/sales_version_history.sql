WITH changes AS (
    SELECT DISTINCT * FROM store_sales_changes
    WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL AND change_type IN ('I', 'U', 'D')
), versions AS (
    SELECT row_number() OVER () AS version, * FROM (
        SELECT *, received_at AS valid_from FROM store_sales
        UNION ALL BY NAME
        SELECT *, changed_at AS valid_from FROM changes WHERE change_type <> 'D')
)
SELECT v.ss_ticket_number, v.ss_item_sk, v.change_id, v.valid_from, e.change_id AS ended_by,
       e.changed_at AS valid_to, v.ss_sold_date_sk, v.ss_store_sk, v.ss_quantity, v.ss_net_paid,
       v.ss_net_paid_inc_tax
FROM versions v
LEFT JOIN changes e ON e.ss_ticket_number = v.ss_ticket_number AND e.ss_item_sk = v.ss_item_sk
                   AND e.change_id::HUGEINT > coalesce(v.change_id, -1e19::HUGEINT)
QUALIFY row_number() OVER (PARTITION BY version ORDER BY e.change_id) = 1
