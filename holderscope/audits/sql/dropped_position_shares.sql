-- uses: qualifying_lines, manager_quarters
WITH lines AS (
    SELECT DISTINCT permno, rdate, mgrno, cusip, shares
    FROM qualifying_lines JOIN manager_quarters USING (mgrno, fdate)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY permno, rdate, mgrno ORDER BY shares DESC) AS place
    FROM lines
)
SELECT
    permno,
    rdate,
    mgrno,
    count(*) AS line_count,
    count(DISTINCT cusip) AS cusip_count,
    max(shares) AS kept_shares,
    sum(shares) FILTER (place > 1) AS dropped_shares
FROM ranked
GROUP BY permno, rdate, mgrno
HAVING count(*) > 1
