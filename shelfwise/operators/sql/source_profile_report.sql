pt AS (
SELECT 'bronze_sales' AS table_name, m.metric, m.value FROM (
  SELECT count(*) AS row_count, 5 AS column_count,
         count(*) - count(DISTINCT coalesce(CAST(Sale_ID AS VARCHAR), '')) AS duplicate_key_rows,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Sale_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Sale_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Date, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Date,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Store_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Product_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Units AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Units
  FROM bronze_sales) UNPIVOT (value FOR metric IN (COLUMNS(*))) m
UNION ALL
SELECT 'bronze_products', m.metric, m.value FROM (
  SELECT count(*) AS row_count, 5 AS column_count,
         count(*) - count(DISTINCT coalesce(CAST(Product_ID AS VARCHAR), '')) AS duplicate_key_rows,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Product_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Product_Name, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_Name,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Product_Category, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_Category,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Product_Cost, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_Cost,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Product_Price, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_Price
  FROM bronze_products) UNPIVOT (value FOR metric IN (COLUMNS(*))) m
UNION ALL
SELECT 'bronze_stores', m.metric, m.value FROM (
  SELECT count(*) AS row_count, 5 AS column_count,
         count(*) - count(DISTINCT coalesce(CAST(Store_ID AS VARCHAR), '')) AS duplicate_key_rows,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Store_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Store_Name, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_Name,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Store_City, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_City,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Store_Location, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_Location,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Store_Open_Date, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_Open_Date
  FROM bronze_stores) UNPIVOT (value FOR metric IN (COLUMNS(*))) m
UNION ALL
SELECT 'bronze_inventory', m.metric, m.value FROM (
  SELECT count(*) AS row_count, 3 AS column_count,
         count(*) - count(DISTINCT (coalesce(CAST(Store_ID AS VARCHAR), ''), coalesce(CAST(Product_ID AS VARCHAR), ''))) AS duplicate_key_rows,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Store_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Store_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Product_ID AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Product_ID,
         count(*) FILTER (WHERE regexp_full_match(coalesce(CAST(Stock_On_Hand AS VARCHAR), ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Stock_On_Hand
  FROM bronze_inventory) UNPIVOT (value FOR metric IN (COLUMNS(*))) m
UNION ALL
SELECT 'bronze_calendar', m.metric, m.value FROM (
  SELECT count(*) AS row_count, 1 AS column_count,
         count(*) - count(DISTINCT coalesce(Date, '')) AS duplicate_key_rows,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Date, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Date
  FROM bronze_calendar) UNPIVOT (value FOR metric IN (COLUMNS(*))) m
UNION ALL
SELECT 'data_dictionary', m.metric, m.value FROM (
  SELECT count(*) AS row_count, 3 AS column_count,
         count(*) - count(DISTINCT (coalesce("Table", ''), coalesce(Field, ''))) AS duplicate_key_rows,
         count(*) FILTER (WHERE regexp_full_match(coalesce("Table", ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Table,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Field, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Field,
         count(*) FILTER (WHERE regexp_full_match(coalesce(Description, ''), '[\t\n\x0b\f\r\x85\p{Z}]*')) AS blank_Description
  FROM data_dictionary) UNPIVOT (value FOR metric IN (COLUMNS(*))) m),
ps_rows AS (SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d, Units AS u FROM bronze_sales),
ps AS (
SELECT min(d) AS min_date, max(d) AS max_date, count(DISTINCT d) AS distinct_dates,
       count(*) FILTER (WHERE d IS NULL) AS invalid_dates, CAST(sum(u) AS BIGINT) AS total_units,
       CAST(min(u) AS INTEGER) AS min_units, CAST(max(u) AS INTEGER) AS max_units,
       count(*) FILTER (WHERE u <= 0) AS non_positive_units, count(*) FILTER (WHERE u IS NULL) AS invalid_units
FROM ps_rows),
pp_rows AS (SELECT CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(10,2)) END AS c,
             CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS p
      FROM (SELECT replace(replace(regexp_replace(Product_Cost, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '$', ''), ',', '') AS c,
                   replace(replace(regexp_replace(Product_Price, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '$', ''), ',', '') AS p
            FROM bronze_products)),
pp AS (
SELECT count(*) FILTER (WHERE c IS NULL) AS invalid_cost, count(*) FILTER (WHERE p IS NULL) AS invalid_price,
       min(c) AS min_cost, max(c) AS max_cost, min(p) AS min_price, max(p) AS max_price,
       count(*) FILTER (WHERE p < c) AS price_below_cost
FROM pp_rows),
pi AS (
SELECT count(*) FILTER (WHERE Stock_On_Hand = 0) AS zero_stock_rows,
       count(*) FILTER (WHERE Stock_On_Hand < 0) AS negative_stock_rows,
       count(*) FILTER (WHERE Stock_On_Hand IS NULL) AS invalid_stock_rows,
       CAST(sum(Stock_On_Hand) AS BIGINT) AS total_stock
FROM bronze_inventory),
miss AS (
  SELECT count(*) AS m
  FROM (SELECT DISTINCT Store_ID AS store_id FROM bronze_stores WHERE Store_ID IS NOT NULL) s
  CROSS JOIN (SELECT DISTINCT Product_ID AS product_id FROM bronze_products WHERE Product_ID IS NOT NULL) p
  WHERE NOT EXISTS (SELECT 1 FROM bronze_inventory i WHERE i.Store_ID = s.store_id AND i.Product_ID = p.product_id)),
cov AS (
  SELECT (SELECT count(DISTINCT CAST(Store_ID AS VARCHAR)) FROM bronze_stores WHERE Store_ID IS NOT NULL)
         * (SELECT count(DISTINCT CAST(Product_ID AS VARCHAR)) FROM bronze_products WHERE Product_ID IS NOT NULL) AS expected,
         (SELECT count(*) FROM bronze_inventory) AS available, (SELECT m FROM miss) AS missing),
store_text AS (SELECT DISTINCT coalesce(CAST(Store_ID AS VARCHAR), '') AS k FROM bronze_stores),
product_text AS (SELECT DISTINCT coalesce(CAST(Product_ID AS VARCHAR), '') AS k FROM bronze_products),
cal_gap AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT d FROM (SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                        THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d FROM bronze_sales)
    WHERE d IS NOT NULL AND d NOT IN (SELECT calendar_date FROM conformed_calendar WHERE calendar_date IS NOT NULL)))
SELECT 'files' AS section, table_name || '.' || metric AS metric, CAST(value AS VARCHAR) AS value FROM pt
UNION ALL SELECT 'sales', 'min_date', strftime(min_date, '%Y-%m-%d') FROM ps
UNION ALL SELECT 'sales', 'max_date', strftime(max_date, '%Y-%m-%d') FROM ps
UNION ALL SELECT 'sales', 'distinct_dates', CAST(distinct_dates AS VARCHAR) FROM ps
UNION ALL SELECT 'sales', 'invalid_dates', CAST(invalid_dates AS VARCHAR) FROM ps
UNION ALL SELECT 'sales', 'total_units', CAST(total_units AS VARCHAR) FROM ps
UNION ALL SELECT 'sales', 'min_units', CAST(min_units AS VARCHAR) FROM ps
UNION ALL SELECT 'sales', 'max_units', CAST(max_units AS VARCHAR) FROM ps
UNION ALL SELECT 'sales', 'non_positive_units', CAST(non_positive_units AS VARCHAR) FROM ps
UNION ALL SELECT 'sales', 'invalid_units', CAST(invalid_units AS VARCHAR) FROM ps
UNION ALL SELECT 'products', 'invalid_cost', CAST(invalid_cost AS VARCHAR) FROM pp
UNION ALL SELECT 'products', 'invalid_price', CAST(invalid_price AS VARCHAR) FROM pp
UNION ALL SELECT 'products', 'min_cost', CAST(min_cost AS VARCHAR) FROM pp
UNION ALL SELECT 'products', 'max_cost', CAST(max_cost AS VARCHAR) FROM pp
UNION ALL SELECT 'products', 'min_price', CAST(min_price AS VARCHAR) FROM pp
UNION ALL SELECT 'products', 'max_price', CAST(max_price AS VARCHAR) FROM pp
UNION ALL SELECT 'products', 'price_below_cost', CAST(price_below_cost AS VARCHAR) FROM pp
UNION ALL SELECT 'inventory', 'zero_stock_rows', CAST(zero_stock_rows AS VARCHAR) FROM pi
UNION ALL SELECT 'inventory', 'negative_stock_rows', CAST(negative_stock_rows AS VARCHAR) FROM pi
UNION ALL SELECT 'inventory', 'invalid_stock_rows', CAST(invalid_stock_rows AS VARCHAR) FROM pi
UNION ALL SELECT 'inventory', 'total_stock', CAST(total_stock AS VARCHAR) FROM pi
UNION ALL SELECT 'inventory_coverage', 'expected', CAST(expected AS VARCHAR) FROM cov
UNION ALL SELECT 'inventory_coverage', 'available', CAST(available AS VARCHAR) FROM cov
UNION ALL SELECT 'inventory_coverage', 'missing', CAST(missing AS VARCHAR) FROM cov
UNION ALL SELECT 'orphans', 'sales_store', CAST(count(*) AS VARCHAR) FROM bronze_sales
  WHERE coalesce(CAST(Store_ID AS VARCHAR), '') NOT IN (SELECT k FROM store_text)
UNION ALL SELECT 'orphans', 'sales_product', CAST(count(*) AS VARCHAR) FROM bronze_sales
  WHERE coalesce(CAST(Product_ID AS VARCHAR), '') NOT IN (SELECT k FROM product_text)
UNION ALL SELECT 'orphans', 'inventory_store', CAST(count(*) AS VARCHAR) FROM bronze_inventory
  WHERE coalesce(CAST(Store_ID AS VARCHAR), '') NOT IN (SELECT k FROM store_text)
UNION ALL SELECT 'orphans', 'inventory_product', CAST(count(*) AS VARCHAR) FROM bronze_inventory
  WHERE coalesce(CAST(Product_ID AS VARCHAR), '') NOT IN (SELECT k FROM product_text)
UNION ALL SELECT 'calendar', 'sale_dates_missing', CAST(n AS VARCHAR) FROM cal_gap
