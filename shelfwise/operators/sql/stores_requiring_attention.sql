SELECT store_name, CAST(rc AS DECIMAL(28,2)) AS revenue_current, CAST(rp AS DECIMAL(28,2)) AS revenue_previous,
       CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END AS margin_current,
       CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END AS margin_previous,
       CASE WHEN rc <> 0 OR rp <> 0 THEN
         (coalesce(CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END, 0)
          - coalesce(CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END, 0)) * 100 END AS margin_change_pp
FROM store_name_figures
WHERE (rp > 0 AND (rc - rp) * 10 <= -rp) OR (rp < 0 AND (rc - rp) * 10 >= -rp)
   OR (rc <> 0 AND rp <> 0 AND ((rc * rp > 0 AND 50 * (pc * rp - pp * rc) <= -(rc * rp))
                                OR (rc * rp < 0 AND 50 * (pc * rp - pp * rc) >= -(rc * rp))))
   OR (rc <> 0 AND rp = 0 AND ((rc > 0 AND 50 * pc <= -rc) OR (rc < 0 AND 50 * pc >= -rc)))
   OR (rc = 0 AND rp <> 0 AND ((rp > 0 AND -50 * pp <= -rp) OR (rp < 0 AND -50 * pp >= -rp)))
