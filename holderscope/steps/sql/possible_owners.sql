-- uses: holding_totals
SELECT permno, rdate, numinst FROM holding_totals
