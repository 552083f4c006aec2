SELECT p.store_id, p.product_id, p.stock AS stock_on_hand, d.demand AS recent_units,
       CAST(d.demand AS DOUBLE) / 30 AS avg_daily_units,
       CASE WHEN d.demand > 0 THEN CAST(p.stock AS DOUBLE) * 30 / d.demand END AS days_of_supply,
       CASE WHEN p.stock IS NULL THEN NULL
            WHEN p.stock = 0 AND d.demand > 0 THEN 'Out of Stock'
            WHEN d.demand IS NULL OR d.demand = 0 THEN 'No Recent Demand'
            WHEN p.stock * 30 < 3 * d.demand THEN 'Critical'
            WHEN p.stock * 30 < 7 * d.demand THEN 'Warning'
            ELSE 'Normal' END AS supply_status,
       CAST(CASE WHEN d.demand > 0 AND p.stock * 30 < 7 * d.demand THEN 1 ELSE 0 END AS INTEGER) AS replenishment_risk,
       CAST(CASE WHEN p.stock > 0 AND (d.demand IS NULL OR d.demand = 0 OR p.stock * 30 >= 60 * d.demand)
                 THEN 1 ELSE 0 END AS INTEGER) AS overstock_flag
FROM position_stock p LEFT JOIN demand_group d
  ON p.store_id IS NOT DISTINCT FROM d.store_id AND p.product_id = d.product_id
