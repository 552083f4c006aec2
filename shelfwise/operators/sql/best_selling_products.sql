g AS (SELECT product_name, sum(uc) AS uc, sum(up) AS up, sum(rc) AS rc FROM product_figures GROUP BY product_name),
r AS (SELECT *, rank() OVER (ORDER BY uc DESC) AS rk FROM g WHERE uc > 0)
SELECT product_name, CAST(uc AS BIGINT) AS units_current, CAST(up AS BIGINT) AS units_previous,
       CASE WHEN up <> 0 THEN CAST(uc - up AS DOUBLE) / CAST(up AS DOUBLE) END AS units_change_pct,
       CAST(rc AS DECIMAL(28,2)) AS revenue_current
FROM r WHERE rk <= 10
