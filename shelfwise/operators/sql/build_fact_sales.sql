SELECT sale_id, date_key, product_id, store_id, units, unit_price, unit_cost, sales_amount,
       cost_amount, gross_profit
FROM fact_sales
