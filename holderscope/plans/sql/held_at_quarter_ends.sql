-- uses: held
SELECT permno, rdate, mgrno, shares_adj, last_day(rdate + 80) AS next_rdate
FROM held
WHERE rdate = last_day(rdate) AND month(rdate) IN (3, 6, 9, 12)
