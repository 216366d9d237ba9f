WITH dated AS (
    SELECT ss_sold_date_sk, ss_net_paid AS net, ss_net_paid_inc_tax AS gross,
           ss_store_sk IS NOT NULL AND net IS NOT NULL AS by_store, gross IS NOT NULL AS by_day
    FROM store_sales
    WHERE ss_sold_date_sk IS NOT NULL
)
SELECT ss_sold_date_sk,
       coalesce(sum(net) FILTER (by_store), 0)::DECIMAL(28,2) AS store_job_total,
       coalesce(sum(gross) FILTER (by_day), 0)::DECIMAL(28,2) AS day_job_total,
       coalesce(sum(gross - net::DECIMAL(19,2)) FILTER (by_store AND by_day), 0)::DECIMAL(28,2)
           AS tax,
       coalesce(sum(gross) FILTER (by_day AND NOT by_store), 0)::DECIMAL(28,2) AS only_day_job,
       coalesce(sum(net) FILTER (by_store AND NOT by_day), 0)::DECIMAL(28,2) AS only_store_job
FROM dated
WHERE by_store OR by_day
GROUP BY ss_sold_date_sk
