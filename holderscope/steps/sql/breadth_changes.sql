-- uses: security_metrics
SELECT permno, rdate, dbreadth FROM security_metrics
