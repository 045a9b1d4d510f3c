-- uses: mapped_positions
SELECT DISTINCT ON (mgrno, fdate, permno) mgrno, fdate, permno, shares
FROM mapped_positions
WHERE fdate BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
ORDER BY shares DESC
