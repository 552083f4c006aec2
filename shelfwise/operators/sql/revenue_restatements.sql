loads AS (SELECT strftime(sale_date, '%Y-%m') AS ym, min(ingested_at) AS t FROM conformed_sales
          WHERE sale_date IS NOT NULL GROUP BY ALL),
early AS (
  SELECT ym, sale_id, store_id, product_id, units, sale_date,
         row_number() OVER (PARTITION BY ym, sale_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
           store_id DESC NULLS LAST, product_id DESC NULLS LAST, units DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
  FROM conformed_sales JOIN loads ON ingested_at <= t),
a AS (SELECT e.*, CAST(e.units * p.product_price AS DECIMAL(18,2)) AS amount
      FROM early e JOIN dim_product p ON e.product_id = p.product_id
      WHERE rn = 1 AND strftime(sale_date, '%Y-%m') = ym),
b AS (SELECT strftime(sale_date, '%Y-%m') AS ym, sale_id, store_id, product_id, units, sales_amount AS amount
      FROM fact_sales WHERE sale_date IS NOT NULL),
c AS (SELECT coalesce(a.ym, b.ym) AS ym, a.ym IS NOT NULL AS was, b.ym IS NOT NULL AS now, a.amount AS first, b.amount AS latest,
             (a.store_id, a.product_id, a.units) IS DISTINCT FROM (b.store_id, b.product_id, b.units) AS other
      FROM a FULL JOIN b ON a.ym = b.ym AND a.sale_id IS NOT DISTINCT FROM b.sale_id)
SELECT l.ym AS year_month, l.t AS first_loaded_at, CAST(coalesce(sum(first), 0) AS DECIMAL(28,2)) AS revenue_first,
       CAST(coalesce(sum(latest), 0) AS DECIMAL(28,2)) AS revenue_now,
       CAST(coalesce(sum(latest), 0) - coalesce(sum(first), 0) AS DECIMAL(28,2)) AS revenue_change,
       count(*) FILTER (now AND NOT was) AS sales_added, count(*) FILTER (was AND NOT now) AS sales_removed,
       count(*) FILTER (was AND now AND other) AS sales_changed
FROM loads l LEFT JOIN c ON l.ym = c.ym GROUP BY l.ym, l.t
