-- uses: base_panel
WITH spans AS (
    SELECT p.permno, p.rdate, p.ior, e.ior AS past, date_diff('quarter', e.rdate, p.rdate) AS age
    FROM base_panel p JOIN base_panel e USING (permno)
    WHERE age BETWEEN 0 AND 7
)
SELECT
    permno,
    rdate,
    ior,
    max(past) FILTER (age = 1) AS ior_quarter_ago,
    max(past) FILTER (age = 4) AS ior_year_ago,
    count(*)::INTEGER AS quarter_count,
    avg(past) AS ior_mean,
    stddev_samp(past) AS ior_stddev
FROM spans
GROUP BY permno, rdate, ior
