SELECT (SELECT CAST(sum(stock_on_hand) AS BIGINT) FROM fact_inventory_position) AS stock_on_hand,
       (SELECT CAST(sum(inventory_cost_value) AS DECIMAL(28,2)) FROM fact_inventory_position) AS inventory_cost_value,
       CAST(nullif(sum(CASE WHEN d.demand > 0 AND p.stock * 30 < 7 * d.demand THEN 1 ELSE 0 END), 0) AS BIGINT) AS risk_positions,
       CAST(coalesce(sum(CASE WHEN p.stock > 0 AND (d.demand IS NULL OR d.demand = 0 OR p.stock * 30 >= 60 * d.demand) THEN 1 ELSE 0 END), 0) AS BIGINT) AS overstock_positions
FROM position_stock p LEFT JOIN demand_group d
  ON p.store_id IS NOT DISTINCT FROM d.store_id AND p.product_id = d.product_id
