x AS (SELECT store_id,
             CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS pct,
             CASE WHEN rc <> 0 AND rp <> 0 THEN sign(rc) * sign(rp) * sign(pc * rp - pp * rc)
                  WHEN rc <> 0 THEN sign(pc) * sign(rc) WHEN rp <> 0 THEN -sign(pp) * sign(rp) END AS margin_sign,
             CASE WHEN rc <> 0 AND rp <> 0 THEN sign(rc) * sign(rp) * sign(100 * (pc * rp - pp * rc) + rc * rp)
                  WHEN rc <> 0 THEN sign(100 * pc + rc) * sign(rc) WHEN rp <> 0 THEN sign(rp - 100 * pp) * sign(rp) END AS floor_sign,
             rc - rp AS change,
             CASE WHEN up <> 0 THEN CAST(uc - up AS DOUBLE) / CAST(up AS DOUBLE) END AS units_pct
      FROM period_by_store)
SELECT store_id,
       CASE WHEN pct >= 0 THEN 'up' WHEN pct >= -0.05 THEN 'watch' WHEN pct IS NOT NULL THEN 'down' END AS revenue_change_band,
       CASE WHEN margin_sign >= 0 THEN 'up' WHEN floor_sign >= 0 THEN 'watch' WHEN floor_sign < 0 THEN 'down' END AS margin_band,
       CASE WHEN change >= 0 THEN 'up' WHEN change < 0 THEN 'down' END AS revenue_change_sign,
       CASE WHEN units_pct >= 0 THEN 'up' WHEN units_pct < 0 THEN 'down' END AS units_change_sign
FROM x
