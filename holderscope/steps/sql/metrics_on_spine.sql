-- uses: base_panel
SELECT * EXCLUDE (io_missing, ior, io_g1) FROM base_panel
