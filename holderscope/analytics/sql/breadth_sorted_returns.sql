-- uses: base_panel, quarterly_returns
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY rdate ORDER BY dbreadth) - 1 AS b,
        count(*) OVER (PARTITION BY rdate, dbreadth) AS e,
        count(*) OVER (PARTITION BY rdate) AS n
    FROM base_panel
    WHERE dbreadth IS NOT NULL AND me > 0
)
SELECT
    rdate,
    (1 + floor(5 * (b + e / 2) / n))::INTEGER AS quintile,
    count(*) AS security_count,
    min(dbreadth) AS min_dbreadth,
    max(dbreadth) AS max_dbreadth,
    count(next_return) AS return_count,
    avg(1 + next_return) AS equal_gross_return,
    sum(me * (1 + next_return)) / sum(me) FILTER (next_return IS NOT NULL) AS value_gross_return
FROM ranked p LEFT JOIN quarterly_returns r ON r.permno = p.permno AND r.qdate = p.rdate
GROUP BY ALL
