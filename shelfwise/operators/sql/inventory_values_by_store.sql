SELECT store_id, CAST(sum(stock_on_hand) AS BIGINT) AS stock_on_hand,
       CAST(sum(inventory_cost_value) AS DECIMAL(28,2)) AS inventory_cost_value,
       CAST(sum(inventory_retail_value) AS DECIMAL(28,2)) AS inventory_retail_value
FROM fact_inventory_position GROUP BY store_id
