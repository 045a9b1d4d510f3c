-- uses: market_spine, security_metrics
SELECT
    permno, rdate, numowners, io_total, ioc_hhi, dbreadth, cfacshr, p, tso, me,
    (numowners IS NULL)::INTEGER AS io_missing,
    coalesce(io_total / tso, 0) AS ior,
    (ior > 1)::INTEGER AS io_g1
FROM market_spine LEFT JOIN security_metrics USING (permno, rdate)
