-- uses: dated_filings
SELECT mgrno, rdate, min(fdate) AS fdate FROM dated_filings GROUP BY mgrno, rdate
