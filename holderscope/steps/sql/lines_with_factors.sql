-- uses: qualifying_lines
SELECT permno, fdate, mgrno, max(shares) AS shares, cfacshr, p, tso, me
FROM qualifying_lines
GROUP BY ALL
