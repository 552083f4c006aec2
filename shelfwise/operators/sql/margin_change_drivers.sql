x AS (
  SELECT f.store_id, f.product_id, p.product_category, f.sale_date >= w.cur_start AS now, f.sales_amount AS r, f.gross_profit AS g
  FROM fact_sales f CROSS JOIN report w LEFT JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.sale_date BETWEEN w.cur_start AND w.cur_end OR f.sale_date BETWEEN w.prev_start AND w.prev_end),
l AS (SELECT 'store' AS level, CAST(store_id AS VARCHAR) AS member, now, r, g FROM x
      UNION ALL SELECT 'category', product_category, now, r, g FROM x
      UNION ALL SELECT 'product', CAST(product_id AS VARCHAR), now, r, g FROM x),
m AS (SELECT level, member,
             CAST(coalesce(sum(r) FILTER (now), 0) AS DOUBLE) AS r1, CAST(coalesce(sum(r) FILTER (NOT now), 0) AS DOUBLE) AS r0,
             CAST(coalesce(sum(g) FILTER (now), 0) AS DOUBLE) AS p1, CAST(coalesce(sum(g) FILTER (NOT now), 0) AS DOUBLE) AS p0
      FROM l GROUP BY level, member),
t AS (SELECT CAST(sum(r) FILTER (now) AS DOUBLE) AS a1, CAST(sum(r) FILTER (NOT now) AS DOUBLE) AS a0,
             CAST(sum(g) FILTER (NOT now) AS DOUBLE) / CAST(sum(r) FILTER (NOT now) AS DOUBLE) AS m0 FROM x),
c AS (SELECT level, member, 100 * ((p1 - m0 * r1) / a1 - (p0 - m0 * r0) / a0) AS whole,
             CASE WHEN r0 <> 0 THEN 100 * (r1 / a1 - r0 / a0) * (p0 / r0 - m0) END AS mix
      FROM m CROSS JOIN t WHERE a1 <> 0 AND a0 <> 0)
SELECT level, member, round(whole, 9) AS contribution_pp, round(coalesce(mix, whole), 9) AS mix_effect_pp,
       round(whole - coalesce(mix, whole), 9) AS own_margin_effect_pp
FROM c
