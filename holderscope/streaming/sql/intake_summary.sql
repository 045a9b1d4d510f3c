-- uses: positive_positions
SELECT
    mgrno,
    fdate,
    count(*) AS line_count,
    count(DISTINCT cusip) AS cusip_count,
    sum(shares) AS total_shares
FROM (SELECT DISTINCT * FROM positive_positions)
WHERE mgrno IS NOT NULL AND fdate IS NOT NULL AND cusip IS NOT NULL
GROUP BY mgrno, fdate
