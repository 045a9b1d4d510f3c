-- uses: base_panel
WITH cells AS (
    UNPIVOT (SELECT permno, rdate, ior, ioc_hhi, dbreadth FROM base_panel)
    ON ior, ioc_hhi, dbreadth INTO NAME measure VALUE x
), bounds AS (
    SELECT
        rdate,
        measure,
        list(x ORDER BY x)[ceil(count(*) / 100)::BIGINT] AS low,
        list(x ORDER BY x)[ceil(99 * count(*) / 100)::BIGINT] AS high
    FROM cells
    GROUP BY rdate, measure
)
SELECT
    permno,
    rdate,
    max(least(greatest(x, low), high)) FILTER (measure = 'ior') AS ior_w,
    max(least(greatest(x, low), high)) FILTER (measure = 'ioc_hhi') AS ioc_hhi_w,
    max(least(greatest(x, low), high)) FILTER (measure = 'dbreadth') AS dbreadth_w
FROM cells JOIN bounds USING (rdate, measure)
GROUP BY permno, rdate
