-- uses: breadth_components
SELECT permno, rdate, lag_numinst, lag_d_owner FROM breadth_components
