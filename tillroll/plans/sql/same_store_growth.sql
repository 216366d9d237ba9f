WITH dated AS (
    SELECT *, DATE '1970-01-01' + (ss_sold_date_sk - 2440588)::INTEGER AS sold_on
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 1721426 AND 5373484  -- the years 1 to 9999
), months AS (
    SELECT ss_store_sk, year(sold_on)::INTEGER AS sale_year, month(sold_on)::INTEGER AS sale_month,
           sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM dated
    GROUP BY ALL
)
SELECT m.*, p.total AS prior_total,
       CASE WHEN p.total > 0
            THEN ((m.total - p.total) * 100)::HUGEINT / (p.total * 100)::HUGEINT END AS growth
FROM months m
LEFT JOIN months p
  ON p.ss_store_sk = m.ss_store_sk AND p.sale_month = m.sale_month AND p.sale_year = m.sale_year - 1
