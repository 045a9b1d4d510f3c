-- uses: base_panel
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY rdate ORDER BY me) - 1 AS b,
        count(*) OVER (PARTITION BY rdate) AS n
    FROM base_panel
    WHERE me > 0
)
SELECT
    rdate,
    (1 + floor(10 * b / n))::INTEGER AS decile,
    count(*) AS security_count,
    min(me) AS min_me,
    max(me) AS max_me,
    avg(ior) AS mean_ior,
    avg(coalesce(numowners, 0)) AS mean_owners,
    avg(ioc_hhi) AS mean_hhi
FROM ranked
GROUP BY ALL
