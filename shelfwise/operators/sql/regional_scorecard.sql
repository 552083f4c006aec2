fl AS (SELECT *, ((rp > 0 AND (rc - rp) * 10 <= -rp) OR (rp < 0 AND (rc - rp) * 10 >= -rp)
   OR (rc <> 0 AND rp <> 0 AND ((rc * rp > 0 AND 50 * (pc * rp - pp * rc) <= -(rc * rp))
                                OR (rc * rp < 0 AND 50 * (pc * rp - pp * rc) >= -(rc * rp))))
   OR (rc <> 0 AND rp = 0 AND ((rc > 0 AND 50 * pc <= -rc) OR (rc < 0 AND 50 * pc >= -rc)))
   OR (rc = 0 AND rp <> 0 AND ((rp > 0 AND -50 * pp <= -rp) OR (rp < 0 AND -50 * pp >= -rp)))) AS flag
       FROM period_by_store),
iv AS (SELECT store_id, CAST(sum(stock_on_hand) AS BIGINT) AS stock,
              CAST(sum(inventory_cost_value) AS DECIMAL(28,2)) AS cost
       FROM fact_inventory_position GROUP BY store_id),
rk AS (SELECT store_id, CAST(nullif(sum(risk), 0) AS BIGINT) AS risk, CAST(sum(over) AS BIGINT) AS over
       FROM position_flags GROUP BY store_id),
u AS (SELECT d.store_id, d.store_city, fl.rc, fl.rp, fl.pc, fl.pp, fl.flag, iv.stock, iv.cost, rk.risk, rk.over
      FROM dim_store d JOIN fl ON fl.store_id = d.store_id
      LEFT JOIN iv ON iv.store_id = d.store_id LEFT JOIN rk ON rk.store_id = d.store_id),
lv AS (SELECT 'store' AS level, store_city, store_id, * EXCLUDE (store_city, store_id) FROM u
       UNION ALL SELECT 'city', store_city, NULL, * EXCLUDE (store_city, store_id) FROM u
       UNION ALL SELECT 'total', NULL, NULL, * EXCLUDE (store_city, store_id) FROM u),
ag AS (SELECT level, store_city, store_id, count(*) AS stores, sum(rc) AS rc, sum(rp) AS rp, sum(pc) AS pc, sum(pp) AS pp,
              count(*) FILTER (flag) AS flagged, sum(stock) AS stock, sum(cost) AS cost, sum(risk) AS risk, sum(over) AS over
       FROM lv GROUP BY level, store_city, store_id)
SELECT level, store_city, store_id, stores, CAST(rc AS DECIMAL(28,2)) AS revenue_current, CAST(rp AS DECIMAL(28,2)) AS revenue_previous,
       CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END AS margin_current,
       CASE WHEN rc <> 0 OR rp <> 0 THEN
         (coalesce(CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END, 0)
          - coalesce(CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END, 0)) * 100 END AS margin_change_pp,
       flagged AS stores_requiring_attention, CAST(stock AS BIGINT) AS stock_on_hand, CAST(cost AS DECIMAL(28,2)) AS inventory_cost_value,
       CAST(risk AS BIGINT) AS risk_positions, CAST(over AS BIGINT) AS overstock_positions
FROM ag
