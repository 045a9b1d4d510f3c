-- uses: base_panel
SELECT permno, rdate, io_total, coalesce(io_total, 0) AS shares_held FROM base_panel
