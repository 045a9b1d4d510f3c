-- uses: ownership_panel
SELECT permno, rdate, io_ded, io_qix, io_tra FROM ownership_panel
