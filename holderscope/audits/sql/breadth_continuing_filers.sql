-- uses: market_spine, manager_quarters, held
WITH quarters AS (
    SELECT DISTINCT rdate, date_trunc('quarter', rdate)::DATE - 1 AS previous FROM market_spine
), continuing AS MATERIALIZED (
    SELECT a.mgrno, q.rdate, q.previous
    FROM quarters q
    JOIN manager_quarters a ON a.rdate = q.rdate
    JOIN manager_quarters b ON b.rdate = q.previous AND b.mgrno = a.mgrno
), filers AS (
    SELECT rdate, count(*) AS n FROM continuing GROUP BY rdate
), later AS (
    SELECT permno, rdate, count(*) AS n FROM continuing JOIN held USING (mgrno, rdate) GROUP BY ALL
), earlier AS (
    SELECT permno, c.rdate, count(*) AS n
    FROM continuing c JOIN held h ON h.mgrno = c.mgrno AND h.rdate = c.previous
    GROUP BY ALL
)
SELECT
    permno,
    rdate,
    coalesce(filers.n, 0) AS filer_count,
    coalesce(later.n, 0) AS owners_now,
    coalesce(earlier.n, 0) AS owners_before,
    (owners_now - owners_before) / filers.n AS breadth_change
FROM market_spine
LEFT JOIN filers USING (rdate)
LEFT JOIN later USING (permno, rdate)
LEFT JOIN earlier USING (permno, rdate)
