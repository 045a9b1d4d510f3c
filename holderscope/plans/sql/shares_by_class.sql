-- uses: held
SELECT
    permno,
    rdate,
    sum(if(tqi = 'DED', shares_adj, 0)) AS shares_ded,
    sum(if(tqi = 'QIX', shares_adj, 0)) AS shares_qix,
    sum(if(tqi = 'TRA', shares_adj, 0)) AS shares_tra
FROM held h LEFT JOIN manager_classes c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
GROUP BY permno, rdate
