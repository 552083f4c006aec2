stock AS (
  SELECT s.store_city, p.product_category, CAST(sum(i.stock_on_hand) AS BIGINT) AS stock,
         CAST(sum(i.inventory_cost_value) AS DECIMAL(28,2)) AS cost, CAST(sum(i.inventory_retail_value) AS DECIMAL(28,2)) AS retail
  FROM fact_inventory_position i LEFT JOIN dim_store s ON i.store_id = s.store_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id GROUP BY ALL),
sold AS (
  SELECT s.store_city, p.product_category, d.sale_date, d.units,
         max(d.sale_date) OVER (PARTITION BY s.store_city, p.product_category) AS l
  FROM daily_pair d LEFT JOIN dim_store s ON d.store_id = s.store_id LEFT JOIN dim_product p ON d.product_id = p.product_id),
demand AS (SELECT store_city, product_category, CAST(sum(units) AS BIGINT) AS recent FROM sold
           WHERE sale_date > l - INTERVAL 30 DAY GROUP BY ALL),
flags AS (SELECT s.store_city, p.product_category, sum(f.risk) AS risk, sum(f.over) AS over
          FROM position_flags f LEFT JOIN dim_store s ON f.store_id = s.store_id
          LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY ALL)
SELECT a.store_city, a.product_category, stock AS stock_on_hand, cost AS inventory_cost_value,
       retail AS inventory_retail_value, recent AS recent_units,
       CASE WHEN recent > 0 THEN CAST(stock AS DOUBLE) * 30 / recent END AS days_of_supply,
       CAST(nullif(risk, 0) AS BIGINT) AS risk_positions, CAST(coalesce(over, 0) AS BIGINT) AS overstock_positions
FROM stock a
LEFT JOIN demand b ON a.store_city IS NOT DISTINCT FROM b.store_city AND a.product_category IS NOT DISTINCT FROM b.product_category
LEFT JOIN flags c ON a.store_city IS NOT DISTINCT FROM c.store_city AND a.product_category IS NOT DISTINCT FROM c.product_category
