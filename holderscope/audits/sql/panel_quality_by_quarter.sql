-- uses: base_panel
SELECT
    rdate,
    count(*) AS security_count,
    sum(io_missing)::BIGINT AS missing_count,
    sum(io_g1)::BIGINT AS above_one_count,
    count(*) - count(p) AS no_price_count,
    count(*) - count(dbreadth) AS no_breadth_count,
    avg(ior) AS mean_ior,
    median(ior) AS median_ior,
    sum(ior * me) FILTER (me > 0) / sum(me) FILTER (me > 0) AS weighted_ior
FROM base_panel
GROUP BY rdate
