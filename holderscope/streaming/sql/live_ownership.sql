-- uses: security_metrics
SELECT permno, rdate, numowners, io_total, ioc_hhi FROM security_metrics
