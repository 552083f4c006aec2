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
  FROM data_dictionary) UNPIVOT (value FOR metric IN (COLUMNS(*))) m
