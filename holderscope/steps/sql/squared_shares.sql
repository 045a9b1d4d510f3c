-- uses: holding_totals
SELECT permno, rdate, io_ss FROM holding_totals
