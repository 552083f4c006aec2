SELECT * FROM fact_inventory_position
