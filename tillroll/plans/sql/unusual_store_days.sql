WITH totals AS (
    SELECT ss_store_sk, ss_sold_date_sk,
           CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1
                WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3
                ELSE 4 END AS period, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
), medians AS (
    SELECT ss_store_sk, period, count(*) AS days,
           list_sort(list(total))[(count(*) + 1) // 2] AS median_total
    FROM totals
    GROUP BY ALL
), deviations AS (
    SELECT ss_store_sk, period, days, median_total,
           list_sort(list(abs(total - median_total)))[(count(*) + 1) // 2] AS deviation
    FROM totals JOIN medians USING (ss_store_sk, period)
    GROUP BY ALL
)
SELECT totals.*, median_total, deviation::DECIMAL(28,2) AS deviation,
       days >= 5 AND deviation > 0 AND abs(total - median_total) > 4 * deviation AS unusual
FROM totals JOIN deviations USING (ss_store_sk, period)
