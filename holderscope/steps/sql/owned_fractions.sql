-- uses: base_panel
SELECT permno, rdate, ior FROM base_panel
