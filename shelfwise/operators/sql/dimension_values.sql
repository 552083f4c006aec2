SELECT store_city AS value, CAST(row_number() OVER (ORDER BY store_city) AS INTEGER) AS sort_order
FROM (SELECT DISTINCT store_city FROM dim_store WHERE store_city IS NOT NULL)
