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
       FROM position_flags GROUP BY store_id)
SELECT fl.store_id, fl.store_name, CAST(rc AS DECIMAL(28,2)) AS revenue_current,
       CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CASE WHEN rc <> 0 OR rp <> 0 THEN
         (coalesce(CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END, 0)
          - coalesce(CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END, 0)) * 100 END AS margin_change_pp,
       CAST(CASE WHEN flag THEN 1 ELSE 0 END AS INTEGER) AS attention_flag,
       iv.stock AS stock_on_hand, iv.cost AS inventory_cost_value, rk.risk AS risk_positions,
       rk.over AS overstock_positions
FROM fl LEFT JOIN iv ON fl.store_id = iv.store_id LEFT JOIN rk ON fl.store_id = rk.store_id
