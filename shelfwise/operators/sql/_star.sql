WITH
conformed_products AS (
  SELECT CAST(Product_ID AS BIGINT) AS product_id,
         trim(Product_Name, ' ') AS product_name,
         trim(Product_Category, ' ') AS product_category,
         TRY_CAST(replace(replace(trim(Product_Cost, ' '), '$', ''), ',', '') AS DECIMAL(10,2)) AS product_cost,
         TRY_CAST(replace(replace(trim(Product_Price, ' '), '$', ''), ',', '') AS DECIMAL(10,2)) AS product_price,
         try_strptime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingested_at,
         _source_file AS source_file
  FROM bronze_products),
conformed_stores AS (
  SELECT CAST(Store_ID AS BIGINT) AS store_id,
         trim(Store_Name, ' ') AS store_name,
         trim(Store_City, ' ') AS store_city,
         trim(Store_Location, ' ') AS store_location,
         CASE WHEN regexp_full_match(Store_Open_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(Store_Open_Date, '%Y-%m-%d') AS DATE) END AS store_open_date,
         try_strptime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingested_at,
         _source_file AS source_file
  FROM bronze_stores),
conformed_inventory AS (
  SELECT CAST(Store_ID AS BIGINT) AS store_id, CAST(Product_ID AS BIGINT) AS product_id,
         CAST(Stock_On_Hand AS INTEGER) AS stock_on_hand,
         try_strptime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingested_at,
         _source_file AS source_file
  FROM bronze_inventory),
conformed_calendar AS (
  SELECT CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS calendar_date,
         try_strptime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingested_at,
         _source_file AS source_file
  FROM bronze_calendar),
conformed_sales AS (
  SELECT CAST(Sale_ID AS BIGINT) AS sale_id,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS sale_date,
         CAST(Store_ID AS BIGINT) AS store_id, CAST(Product_ID AS BIGINT) AS product_id,
         CAST(Units AS INTEGER) AS units,
         try_strptime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS ingested_at,
         _source_file AS source_file
  FROM bronze_sales),
silver_sales AS (
  SELECT sale_id, sale_date, store_id, product_id, units, ingested_at, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
          ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, store_id DESC NULLS LAST,
          product_id DESC NULLS LAST, units DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
        FROM conformed_sales) WHERE rn = 1),
dim_product AS (
  SELECT product_id, product_name, product_category,
         CAST(product_cost AS DECIMAL(18,2)) AS product_cost,
         CAST(product_price AS DECIMAL(18,2)) AS product_price,
         CAST(product_price - product_cost AS DECIMAL(18,2)) AS unit_margin,
         CAST(CASE WHEN product_price <> 0
                   THEN round((product_price - product_cost) / product_price, 4) END
              AS DECIMAL(18,4)) AS unit_margin_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
          product_name DESC NULLS LAST, product_category DESC NULLS LAST,
          product_cost DESC NULLS LAST, product_price DESC NULLS LAST) AS rn
        FROM conformed_products WHERE product_id IS NOT NULL) WHERE rn = 1),
dim_store AS (
  SELECT store_id, store_name, store_city, store_location, store_open_date
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
          ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
          store_name DESC NULLS LAST, store_city DESC NULLS LAST,
          store_location DESC NULLS LAST, store_open_date DESC NULLS LAST) AS rn
        FROM conformed_stores WHERE store_id IS NOT NULL) WHERE rn = 1),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         d AS calendar_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(month(d) AS INTEGER) AS month_number,
         strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS year_month,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week_number,
         strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend,
         CAST(date_trunc('week', d) AS DATE) AS week_start_date,
         CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0') AS year_week
  FROM (SELECT DISTINCT calendar_date AS d FROM conformed_calendar WHERE calendar_date IS NOT NULL)),
fact_sales AS (
  SELECT s.sale_id,
         CAST(year(s.sale_date) * 10000 + month(s.sale_date) * 100 + day(s.sale_date) AS INTEGER) AS date_key,
         s.product_id, s.store_id, s.units,
         p.product_price AS unit_price, p.product_cost AS unit_cost,
         CAST(s.units * p.product_price AS DECIMAL(18,2)) AS sales_amount,
         CAST(s.units * p.product_cost AS DECIMAL(18,2)) AS cost_amount,
         CAST(CAST(s.units * p.product_price AS DECIMAL(18,2))
              - CAST(s.units * p.product_cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS gross_profit,
         s.sale_date
  FROM silver_sales s JOIN dim_product p ON s.product_id = p.product_id),
fact_inventory_position AS (
  SELECT i.store_id, i.product_id, i.stock_on_hand,
         CAST(i.stock_on_hand * p.product_cost AS DECIMAL(18,2)) AS inventory_cost_value,
         CAST(i.stock_on_hand * p.product_price AS DECIMAL(18,2)) AS inventory_retail_value,
         i.ingested_at AS source_ingested_at
  FROM conformed_inventory i JOIN dim_product p ON i.product_id = p.product_id),
params AS (SELECT CAST(NULL AS DATE) AS given_date, 7 AS n),
report AS (
  SELECT r AS report_date, n,
         r - to_days(n - 1) AS cur_start, r AS cur_end,
         r - to_days(CASE WHEN n = 1 THEN 7 ELSE n END) - to_days(n - 1) AS prev_start,
         r - to_days(CASE WHEN n = 1 THEN 7 ELSE n END) AS prev_end,
         r - to_days(CASE WHEN n = 1 THEN 7 ELSE 2 * n - 1 END) AS cmp_start
  FROM (SELECT coalesce(p.given_date, (SELECT CAST(max(sale_date) AS DATE) FROM fact_sales)) AS r, p.n
        FROM params p)),
period_by_store AS (
  SELECT d.store_id, d.store_name,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.cur_start AND w.cur_end THEN f.sales_amount END), 0) AS rc,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.prev_start AND w.prev_end THEN f.sales_amount END), 0) AS rp,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.cur_start AND w.cur_end THEN f.units END), 0) AS uc,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.prev_start AND w.prev_end THEN f.units END), 0) AS up,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.cur_start AND w.cur_end THEN f.gross_profit END), 0) AS pc,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.prev_start AND w.prev_end THEN f.gross_profit END), 0) AS pp
  FROM dim_store d CROSS JOIN report w
  LEFT JOIN fact_sales f ON f.store_id = d.store_id
  GROUP BY d.store_id, d.store_name),
daily_pair AS (
  SELECT store_id, product_id, sale_date, sum(units) AS units
  FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY ALL),
position_stock AS (
  SELECT store_id, product_id, CAST(sum(stock_on_hand) AS BIGINT) AS stock
  FROM fact_inventory_position GROUP BY ALL),
demand_group AS (
  SELECT d.store_id, d.product_id, CAST(sum(d.units) AS BIGINT) AS demand
  FROM daily_pair d JOIN (SELECT store_id, product_id, max(sale_date) AS l FROM daily_pair GROUP BY ALL) m
    ON d.store_id IS NOT DISTINCT FROM m.store_id AND d.product_id = m.product_id
  WHERE d.sale_date BETWEEN m.l - INTERVAL 29 DAY AND m.l
  GROUP BY ALL),
demand_global AS (
  SELECT d.store_id, d.product_id, CAST(sum(d.units) AS BIGINT) AS demand
  FROM daily_pair d, (SELECT max(sale_date) AS l FROM daily_pair) m
  WHERE d.sale_date BETWEEN m.l - INTERVAL 29 DAY AND m.l
  GROUP BY ALL),
store_name_figures AS (
  SELECT d.store_name,
         coalesce(sum(p.rc), 0) AS rc, coalesce(sum(p.rp), 0) AS rp, coalesce(sum(p.uc), 0) AS uc,
         coalesce(sum(p.up), 0) AS up, coalesce(sum(p.pc), 0) AS pc, coalesce(sum(p.pp), 0) AS pp
  FROM dim_store d LEFT JOIN period_by_store p ON p.store_id = d.store_id
  WHERE d.store_name IS NOT NULL
  GROUP BY d.store_name),
product_figures AS (
  SELECT p.product_id, p.product_name, p.product_category,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.cur_start AND w.cur_end THEN f.sales_amount END), 0) AS rc,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.prev_start AND w.prev_end THEN f.sales_amount END), 0) AS rp,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.cur_start AND w.cur_end THEN f.units END), 0) AS uc,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.prev_start AND w.prev_end THEN f.units END), 0) AS up,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.cur_start AND w.cur_end THEN f.gross_profit END), 0) AS pc,
         coalesce(sum(CASE WHEN f.sale_date BETWEEN w.prev_start AND w.prev_end THEN f.gross_profit END), 0) AS pp
  FROM dim_product p CROSS JOIN report w
  LEFT JOIN fact_sales f ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_category),
name_pairs AS (
  SELECT s.store_name, p.product_name, i.store_id, i.product_id, i.stock_on_hand,
         i.inventory_cost_value, i.inventory_retail_value
  FROM fact_inventory_position i JOIN dim_store s ON i.store_id = s.store_id
  JOIN dim_product p ON i.product_id = p.product_id),
name_daily AS (
  SELECT s.store_name, p.product_name, d.sale_date, sum(d.units) AS units
  FROM daily_pair d JOIN dim_store s ON d.store_id = s.store_id JOIN dim_product p ON d.product_id = p.product_id
  GROUP BY ALL),
name_demand AS (
  SELECT d.store_name, d.product_name, CAST(sum(d.units) AS BIGINT) AS demand
  FROM name_daily d JOIN (SELECT store_name, product_name, max(sale_date) AS l FROM name_daily GROUP BY ALL) m
    ON d.store_name IS NOT DISTINCT FROM m.store_name AND d.product_name IS NOT DISTINCT FROM m.product_name
  WHERE d.sale_date BETWEEN m.l - INTERVAL 29 DAY AND m.l
  GROUP BY ALL),
name_groups AS (
  SELECT g.store_name, g.product_name, g.stock, g.cost, d.demand
  FROM (SELECT store_name, product_name, CAST(sum(stock_on_hand) AS BIGINT) AS stock,
               CAST(sum(inventory_cost_value) AS DECIMAL(28,2)) AS cost
        FROM name_pairs GROUP BY ALL) g
  LEFT JOIN name_demand d ON g.store_name IS NOT DISTINCT FROM d.store_name
                         AND g.product_name IS NOT DISTINCT FROM d.product_name),
position_flags AS (
  SELECT p.store_id, p.product_id,
         CASE WHEN d.demand > 0 AND p.stock * 30 < 7 * d.demand THEN 1 ELSE 0 END AS risk,
         CASE WHEN p.stock > 0 AND (d.demand IS NULL OR d.demand = 0 OR p.stock * 30 >= 60 * d.demand) THEN 1 ELSE 0 END AS over
  FROM position_stock p LEFT JOIN demand_group d
    ON p.store_id IS NOT DISTINCT FROM d.store_id AND p.product_id = d.product_id),
