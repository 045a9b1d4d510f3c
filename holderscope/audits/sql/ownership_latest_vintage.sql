-- uses: dated_filings, qualifying_lines, security_metrics
WITH last_vintages AS (
    SELECT mgrno, rdate, max(fdate) AS fdate
    FROM dated_filings
    WHERE rdate BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
    GROUP BY mgrno, rdate
), restated AS (
    SELECT permno, rdate, mgrno, max(shares) * max(cfacshr) AS shares_adj
    FROM qualifying_lines JOIN last_vintages USING (mgrno, fdate)
    GROUP BY permno, rdate, mgrno
), latest AS (
    SELECT permno, rdate, count(*) AS owners, sum(shares_adj) AS shares
    FROM restated
    WHERE shares_adj > 0
    GROUP BY permno, rdate
)
SELECT
    permno,
    rdate,
    coalesce(numowners, 0) AS numowners_first,
    coalesce(io_total, 0) AS io_total_first,
    coalesce(owners, 0) AS numowners_latest,
    coalesce(shares, 0) AS io_total_latest
FROM security_metrics FULL JOIN latest USING (permno, rdate)
