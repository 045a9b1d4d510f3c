-- uses: held, market_spine, manager_quarters
WITH tags AS MATERIALIZED (
    SELECT q.mgrno, q.rdate, first(tqi ORDER BY c.year DESC, mgrver DESC NULLS LAST, tqi) AS tqi
    FROM manager_quarters q JOIN manager_classes c ON c.mgrno = q.mgrno AND c.year <= year(q.rdate)
    WHERE tqi IN ('DED', 'QIX', 'TRA')
    GROUP BY q.mgrno, q.rdate
)
SELECT
    permno,
    rdate,
    coalesce(sum(shares_adj) FILTER (tqi = 'DED'), 0) / m.tso AS io_ded,
    coalesce(sum(shares_adj) FILTER (tqi = 'QIX'), 0) / m.tso AS io_qix,
    coalesce(sum(shares_adj) FILTER (tqi = 'TRA'), 0) / m.tso AS io_tra,
    coalesce(sum(shares_adj) FILTER (tqi IS NULL), 0) / m.tso AS io_unclassified
FROM market_spine m LEFT JOIN held USING (permno, rdate) LEFT JOIN tags USING (mgrno, rdate)
GROUP BY permno, rdate, m.tso
