-- uses: market_quarterly
SELECT m.permno, m.qdate, if(m.p > 0 AND n.p > 0, n.p / m.p - 1, NULL) AS next_return
FROM market_quarterly m
LEFT JOIN market_quarterly n ON n.permno = m.permno AND n.qdate = last_day(m.qdate + 80)
