-- uses: adjusted_holdings
SELECT
    row_number() OVER (ORDER BY permno, rdate, mgrno) AS row_no,
    permno, rdate, mgrno, fdate, shares, shares_adj
FROM adjusted_holdings
