cat_pos AS (
  SELECT i.*, s.store_name FROM fact_inventory_position i
  JOIN dim_product p ON i.product_id = p.product_id AND p.product_category IS NOT NULL
  JOIN dim_store s ON i.store_id = s.store_id),
v AS (SELECT store_name, CAST(sum(inventory_cost_value) AS DECIMAL(28,2)) AS cost,
             CAST(sum(stock_on_hand) AS BIGINT) AS stock, CAST(sum(inventory_retail_value) AS DECIMAL(28,2)) AS retail
      FROM cat_pos GROUP BY store_name),
f AS (SELECT s.store_name, CAST(nullif(sum(pf.risk), 0) AS BIGINT) AS risk, CAST(sum(pf.over) AS BIGINT) AS over
      FROM position_flags pf JOIN (SELECT DISTINCT store_id, product_id, store_name FROM cat_pos) s
        ON pf.store_id = s.store_id AND pf.product_id = s.product_id
      GROUP BY s.store_name),
r AS (SELECT v.*, f.risk, coalesce(f.over, 0) AS over, rank() OVER (ORDER BY v.cost DESC NULLS LAST) AS rk
      FROM v LEFT JOIN f ON v.store_name IS NOT DISTINCT FROM f.store_name)
SELECT store_name, cost AS inventory_cost_value, stock AS stock_on_hand, retail AS inventory_retail_value,
       risk AS risk_positions, over AS overstock_positions
FROM r WHERE rk <= 7
