-- uses: base_panel
SELECT permno, rdate, io_total, io_missing FROM base_panel
