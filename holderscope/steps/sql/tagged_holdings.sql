-- uses: held
SELECT h.mgrno, permno, rdate, shares_adj, tqi, count(c.mgrno) AS listings
FROM held h LEFT JOIN manager_classes c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
GROUP BY ALL
