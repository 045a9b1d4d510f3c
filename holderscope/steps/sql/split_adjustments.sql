-- uses: adjusted_holdings
SELECT permno, rdate, mgrno, shares, cfacshr, shares_adj FROM adjusted_holdings
