-- uses: security_metrics
SELECT permno, rdate, ioc_hhi FROM security_metrics
