cd AS (SELECT p.product_category, d.sale_date, sum(d.units) AS units
       FROM daily_pair d JOIN dim_product p ON d.product_id = p.product_id
       WHERE p.product_category IS NOT NULL GROUP BY ALL),
dm AS (SELECT c.product_category, CAST(sum(c.units) AS BIGINT) AS demand
       FROM cd c JOIN (SELECT product_category, max(sale_date) AS l FROM cd GROUP BY ALL) m
         ON c.product_category = m.product_category
       WHERE c.sale_date BETWEEN m.l - INTERVAL 29 DAY AND m.l GROUP BY ALL),
st AS (SELECT p.product_category, CAST(sum(i.stock_on_hand) AS BIGINT) AS stock
       FROM fact_inventory_position i JOIN dim_product p ON i.product_id = p.product_id
       WHERE p.product_category IS NOT NULL GROUP BY ALL)
SELECT st.product_category, st.stock AS stock_on_hand, dm.demand AS recent_units,
       CASE WHEN dm.demand > 0 THEN CAST(st.stock AS DOUBLE) * 30 / dm.demand END AS days_of_supply
FROM st LEFT JOIN dm ON st.product_category = dm.product_category
