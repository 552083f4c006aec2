SELECT count(*) AS stores_requiring_attention
FROM period_by_store
WHERE (rp > 0 AND (rc - rp) * 10 <= -rp) OR (rp < 0 AND (rc - rp) * 10 >= -rp)
   OR (rc <> 0 AND rp <> 0 AND ((rc * rp > 0 AND 50 * (pc * rp - pp * rc) <= -(rc * rp))
                                OR (rc * rp < 0 AND 50 * (pc * rp - pp * rc) >= -(rc * rp))))
   OR (rc <> 0 AND rp = 0 AND ((rc > 0 AND 50 * pc <= -rc) OR (rc < 0 AND 50 * pc >= -rc)))
   OR (rc = 0 AND rp <> 0 AND ((rp > 0 AND -50 * pp <= -rp) OR (rp < 0 AND -50 * pp >= -rp)))
