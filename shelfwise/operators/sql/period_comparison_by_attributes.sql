g AS (
  SELECT s.store_city, p.product_category,
         coalesce(sum(f.sales_amount) FILTER (f.sale_date >= w.cur_start), 0) AS rc,
         coalesce(sum(f.sales_amount) FILTER (f.sale_date < w.cur_start), 0) AS rp,
         coalesce(sum(f.units) FILTER (f.sale_date >= w.cur_start), 0) AS uc,
         coalesce(sum(f.units) FILTER (f.sale_date < w.cur_start), 0) AS up,
         coalesce(sum(f.gross_profit) FILTER (f.sale_date >= w.cur_start), 0) AS pc,
         coalesce(sum(f.gross_profit) FILTER (f.sale_date < w.cur_start), 0) AS pp
  FROM fact_sales f CROSS JOIN report w
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.sale_date BETWEEN w.cur_start AND w.cur_end OR f.sale_date BETWEEN w.prev_start AND w.prev_end
  GROUP BY ALL),
m AS (SELECT *, CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END AS mc, CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END AS mp FROM g)
SELECT store_city, product_category,
       CAST(rc AS DECIMAL(28,2)) AS revenue_current, CAST(rp AS DECIMAL(28,2)) AS revenue_previous,
       CAST(rc - rp AS DECIMAL(28,2)) AS revenue_change, CASE WHEN rp <> 0 THEN CAST((rc - rp) AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CAST(uc AS BIGINT) AS units_current, CAST(up AS BIGINT) AS units_previous, CASE WHEN up <> 0 THEN CAST((uc - up) AS DOUBLE) / CAST(up AS DOUBLE) END AS units_change_pct,
       CAST(pc AS DECIMAL(28,2)) AS profit_current, CAST(pp AS DECIMAL(28,2)) AS profit_previous,
       CASE WHEN pp <> 0 THEN CAST((pc - pp) AS DOUBLE) / CAST(pp AS DOUBLE) END AS profit_change_pct, mc AS margin_current, mp AS margin_previous,
       CASE WHEN mc IS NOT NULL OR mp IS NOT NULL THEN (coalesce(mc, 0) - coalesce(mp, 0)) * 100 END AS margin_change_pp
FROM m
