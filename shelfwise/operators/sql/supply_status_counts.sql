pos AS (
  SELECT 'group' AS anchor, p.stock, d.demand FROM position_stock p LEFT JOIN demand_group d
    ON p.store_id IS NOT DISTINCT FROM d.store_id AND p.product_id = d.product_id
  UNION ALL
  SELECT 'global' AS anchor, p.stock, d.demand FROM position_stock p LEFT JOIN demand_global d
    ON p.store_id IS NOT DISTINCT FROM d.store_id AND p.product_id = d.product_id),
st AS (
  SELECT anchor,
         CASE WHEN stock IS NULL THEN NULL
              WHEN stock = 0 AND demand > 0 THEN 'Out of Stock'
              WHEN demand IS NULL OR demand = 0 THEN 'No Recent Demand'
              WHEN stock * 30 < 3 * demand THEN 'Critical'
              WHEN stock * 30 < 7 * demand THEN 'Warning'
              ELSE 'Normal' END AS supply_status,
         CASE WHEN demand > 0 AND stock * 30 < 7 * demand THEN 1 ELSE 0 END AS risk,
         CASE WHEN stock > 0 AND (demand IS NULL OR demand = 0 OR stock * 30 >= 60 * demand) THEN 1 ELSE 0 END AS over
  FROM pos)
SELECT anchor, supply_status, count(*) AS positions, CAST(sum(risk) AS BIGINT) AS risk_positions,
       CAST(sum(over) AS BIGINT) AS overstock_positions
FROM st GROUP BY anchor, supply_status
