-- uses: base_panel
SELECT permno, rdate, ior, io_g1 FROM base_panel
