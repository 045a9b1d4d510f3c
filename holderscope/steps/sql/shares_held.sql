-- uses: holding_totals
SELECT permno, rdate, io_total FROM holding_totals
