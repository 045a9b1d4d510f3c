-- uses: named_filings
SELECT
    mgrno,
    first(name ORDER BY fdate DESC, rdate DESC, name DESC) FILTER (name IS NOT NULL) AS latest_name,
    count(DISTINCT name) AS name_count,
    min(rdate) AS first_rdate,
    max(rdate) AS last_rdate,
    count(DISTINCT rdate) AS report_count
FROM named_filings
WHERE rdate IS NOT NULL AND fdate IS NOT NULL
GROUP BY mgrno
