g AS (SELECT product_name, min(product_category) AS product_category, sum(rc) AS rc, sum(rp) AS rp,
             sum(uc) AS uc, sum(up) AS up, sum(pc) AS pc, sum(pp) AS pp
      FROM product_figures WHERE product_category IS NOT NULL GROUP BY product_name),
r AS (SELECT *, rank() OVER (ORDER BY rc - rp ASC) AS rk FROM g)
SELECT product_name, product_category, CAST(rc - rp AS DECIMAL(28,2)) AS revenue_change,
       CAST(rc AS DECIMAL(28,2)) AS revenue_current, CAST(rp AS DECIMAL(28,2)) AS revenue_previous,
       CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CAST(uc AS BIGINT) AS units_current,
       CASE WHEN up <> 0 THEN CAST(uc - up AS DOUBLE) / CAST(up AS DOUBLE) END AS units_change_pct,
       CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END AS margin_current,
       CASE WHEN rc <> 0 OR rp <> 0 THEN
         (coalesce(CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END, 0)
          - coalesce(CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END, 0)) * 100 END AS margin_change_pp
FROM r WHERE rk <= 10
