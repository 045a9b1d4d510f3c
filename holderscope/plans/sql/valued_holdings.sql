-- uses: held, market_spine
SELECT
    mgrno,
    rdate,
    permno,
    shares_adj,
    shares_adj * m.p AS value_usd,
    shares_adj / m.tso AS stake,
    value_usd / sum(value_usd) OVER (PARTITION BY mgrno, rdate) AS weight
FROM held JOIN market_spine m USING (permno, rdate)
WHERE m.p > 0
