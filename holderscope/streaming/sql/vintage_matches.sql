-- uses: dated_filings
WITH filed AS (
    SELECT mgrno, fdate, count(DISTINCT rdate) AS n FROM dated_filings GROUP BY mgrno, fdate
), listed AS (
    SELECT mgrno, fdate, count(*) AS n
    FROM positions
    WHERE mgrno IS NOT NULL AND fdate IS NOT NULL
    GROUP BY mgrno, fdate
)
SELECT
    mgrno,
    fdate,
    coalesce(filed.n, 0) AS report_count,
    coalesce(listed.n, 0) AS position_count,
    CASE
        WHEN position_count = 0 THEN 'no_positions'
        WHEN report_count = 0 THEN 'no_filing'
        ELSE 'matched'
    END AS status
FROM filed FULL JOIN listed USING (mgrno, fdate)
