-- uses: manager_quarters, dated_filings, positive_positions
WITH filled AS MATERIALIZED (
    SELECT DISTINCT mgrno, rdate, fdate
    FROM dated_filings SEMI JOIN positive_positions USING (mgrno, fdate)
), facts AS (
    SELECT
        rdate,
        fdate > rdate AS late,
        EXISTS (
            FROM dated_filings f WHERE f.mgrno = q.mgrno AND f.rdate = q.rdate AND f.fdate <> q.fdate
        ) AS restated,
        count(*) OVER (PARTITION BY mgrno, fdate) > 1 AS shared,
        EXISTS (
            FROM filled f WHERE f.mgrno = q.mgrno AND f.rdate = q.rdate AND f.fdate = q.fdate
        ) AS first_filled,
        EXISTS (FROM filled f WHERE f.mgrno = q.mgrno AND f.rdate = q.rdate) AS any_filled
    FROM manager_quarters q
)
SELECT
    rdate,
    count(*) AS report_count,
    count(*) FILTER (late) AS late_count,
    count(*) FILTER (restated) AS restated_count,
    count(*) FILTER (shared) AS shared_count,
    count(*) FILTER (NOT first_filled) AS empty_count,
    count(*) FILTER (any_filled AND NOT first_filled) AS recoverable_count
FROM facts
GROUP BY rdate
