SELECT store_id, max(sale_date) AS latest_sales_date FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY store_id
