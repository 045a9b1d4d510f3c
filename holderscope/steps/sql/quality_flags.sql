-- uses: base_panel
SELECT permno, rdate, io_missing, io_g1 FROM base_panel
