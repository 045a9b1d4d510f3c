-- uses: first_vintages
WITH neighbours AS (
    SELECT *, lag(rdate) OVER history AS earlier, lead(rdate) OVER history AS later
    FROM first_vintages
    WINDOW history AS (PARTITION BY mgrno ORDER BY rdate)
)
SELECT
    mgrno,
    rdate,
    fdate,
    (earlier IS NULL OR date_diff('quarter', earlier, rdate) > 1)::INTEGER AS first_report,
    (later IS NULL OR date_diff('quarter', rdate, later) > 1)::INTEGER AS last_report,
    count(*) OVER (PARTITION BY rdate) AS num_inst
FROM neighbours
WHERE rdate BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
