-- uses: breadth_components
SELECT permno, rdate, d_owner FROM breadth_components
