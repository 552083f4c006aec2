named AS (SELECT * FROM dim_store WHERE store_name IS NOT NULL),
picked AS (SELECT * FROM named WHERE store_city = (SELECT arg_min(store_city, store_id) FROM dim_store WHERE store_city IS NOT NULL))
SELECT 'store_city' AS attribute, store_city AS value, CAST(row_number() OVER (ORDER BY store_city) AS INTEGER) AS sort_order
FROM named WHERE store_city IS NOT NULL GROUP BY store_city
UNION ALL
SELECT 'store_name' AS attribute, store_name AS value, CAST(row_number() OVER (ORDER BY store_name) AS INTEGER) AS sort_order
FROM picked WHERE store_name IS NOT NULL GROUP BY store_name
UNION ALL
SELECT 'store_location' AS attribute, store_location AS value, CAST(row_number() OVER (ORDER BY store_location) AS INTEGER) AS sort_order
FROM picked WHERE store_location IS NOT NULL GROUP BY store_location
UNION ALL
SELECT 'product_category' AS attribute, product_category AS value, CAST(row_number() OVER (ORDER BY product_category) AS INTEGER) AS sort_order
FROM dim_product WHERE product_category IS NOT NULL GROUP BY product_category
UNION ALL
SELECT 'product_name' AS attribute, product_name AS value, CAST(row_number() OVER (ORDER BY product_name) AS INTEGER) AS sort_order
FROM dim_product WHERE product_name IS NOT NULL GROUP BY product_name
UNION ALL
SELECT 'month_name' AS attribute, month_name AS value, CAST(row_number() OVER (ORDER BY min(month_number)) AS INTEGER) AS sort_order
FROM dim_date WHERE month_name IS NOT NULL GROUP BY month_name
UNION ALL
SELECT 'day_name' AS attribute, day_name AS value, CAST(row_number() OVER (ORDER BY min(day_of_week_number)) AS INTEGER) AS sort_order
FROM dim_date WHERE day_name IS NOT NULL GROUP BY day_name
UNION ALL
SELECT 'year_week' AS attribute, year_week AS value, CAST(row_number() OVER (ORDER BY year_week) AS INTEGER) AS sort_order
FROM dim_date WHERE year_week IS NOT NULL GROUP BY year_week
