SELECT store_name, product_name, stock AS stock_on_hand, demand AS recent_units,
       CAST(stock AS DOUBLE) * 30 / demand AS days_of_supply,
       CASE WHEN stock = 0 AND demand > 0 THEN 'Out of Stock'
            WHEN stock * 30 < 3 * demand THEN 'Critical'
            WHEN stock * 30 < 7 * demand THEN 'Warning' ELSE 'Normal' END AS supply_status
FROM name_groups
WHERE stock IS NOT NULL AND demand > 0 AND stock * 30 < 7 * demand
