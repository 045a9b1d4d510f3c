-- uses: positive_positions, code_pairs
SELECT cusip, mgrno, fdate, shares, permno FROM positive_positions JOIN code_pairs USING (cusip)
