-- uses: holding_totals
SELECT permno, rdate, numowners FROM holding_totals
