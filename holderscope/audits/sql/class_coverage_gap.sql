-- uses: held, base_panel
WITH listed AS (
    SELECT
        permno,
        rdate,
        shares_adj,
        (
            SELECT count(*)
            FROM manager_classes c
            WHERE c.mgrno = h.mgrno AND c.year = year(h.rdate) AND tqi IN ('DED', 'QIX', 'TRA')
        ) AS k
    FROM held h
)
SELECT
    permno,
    rdate,
    ior,
    count(*) FILTER (k = 0) AS unclassified_owners,
    sum(if(k = 0, shares_adj, 0)) / tso AS io_unclassified,
    sum(if(k > 1, (k - 1) * shares_adj, 0)) / tso AS io_overcounted
FROM listed JOIN base_panel USING (permno, rdate)
GROUP BY permno, rdate, ior, tso
