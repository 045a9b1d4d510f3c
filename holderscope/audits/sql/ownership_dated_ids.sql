-- uses: qualifying_lines, manager_quarters, security_metrics
WITH lines AS MATERIALIZED (
    FROM qualifying_lines l
    WHERE EXISTS (
        FROM id_history i
        WHERE i.ncusip = l.cusip AND i.permno = l.permno
            AND coalesce(i.namedt <= l.fdate, true) AND coalesce(l.fdate <= i.nameendt, true)
    )
), dated AS (
    SELECT permno, rdate, mgrno, max(shares) * max(cfacshr) AS shares_adj
    FROM lines JOIN manager_quarters USING (mgrno, fdate)
    GROUP BY permno, rdate, mgrno
    HAVING shares_adj > 0
)
SELECT
    permno,
    rdate,
    numowners,
    io_total,
    count(shares_adj) AS numowners_dated,
    coalesce(sum(shares_adj), 0) AS io_total_dated
FROM security_metrics LEFT JOIN dated USING (permno, rdate)
GROUP BY permno, rdate, numowners, io_total
