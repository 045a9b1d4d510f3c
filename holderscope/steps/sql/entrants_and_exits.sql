-- uses: holding_totals
SELECT permno, rdate, newinst, oldinst FROM holding_totals
