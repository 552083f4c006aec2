SELECT store_id, store_name,
       CAST(rc AS DECIMAL(28,2)) AS revenue_current, CAST(rp AS DECIMAL(28,2)) AS revenue_previous,
       CAST(rc - rp AS DECIMAL(28,2)) AS revenue_change,
       CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CAST(uc AS BIGINT) AS units_current, CAST(up AS BIGINT) AS units_previous,
       CASE WHEN up <> 0 THEN CAST(uc - up AS DOUBLE) / CAST(up AS DOUBLE) END AS units_change_pct,
       CAST(pc AS DECIMAL(28,2)) AS profit_current, CAST(pp AS DECIMAL(28,2)) AS profit_previous,
       CASE WHEN pp <> 0 THEN CAST(pc - pp AS DOUBLE) / CAST(pp AS DOUBLE) END AS profit_change_pct,
       mc AS margin_current, mp AS margin_previous,
       CASE WHEN mc IS NOT NULL OR mp IS NOT NULL THEN (coalesce(mc, 0) - coalesce(mp, 0)) * 100 END AS margin_change_pp,
       CAST(CASE WHEN (rp > 0 AND (rc - rp) * 10 <= -rp) OR (rp < 0 AND (rc - rp) * 10 >= -rp)
                   OR (rc <> 0 AND rp <> 0 AND ((rc * rp > 0 AND 50 * (pc * rp - pp * rc) <= -(rc * rp))
                                                OR (rc * rp < 0 AND 50 * (pc * rp - pp * rc) >= -(rc * rp))))
                   OR (rc <> 0 AND rp = 0 AND ((rc > 0 AND 50 * pc <= -rc) OR (rc < 0 AND 50 * pc >= -rc)))
                   OR (rc = 0 AND rp <> 0 AND ((rp > 0 AND -50 * pp <= -rp) OR (rp < 0 AND -50 * pp >= -rp)))
                 THEN 1 ELSE 0 END AS INTEGER) AS attention_flag
FROM (SELECT *, CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END AS mc,
                CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END AS mp
      FROM period_by_store)
