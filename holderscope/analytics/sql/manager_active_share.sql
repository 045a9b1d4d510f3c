-- uses: valued_holdings, market_spine
WITH benchmark AS (
    SELECT permno, rdate, me / sum(me) OVER (PARTITION BY rdate) AS market_weight
    FROM market_spine
    WHERE p > 0
)
SELECT
    mgrno,
    rdate,
    (sum(abs(weight - market_weight)) + 1 - sum(market_weight)) / 2 AS active_share,
    sum(market_weight) AS market_coverage
FROM valued_holdings JOIN benchmark USING (permno, rdate)
GROUP BY mgrno, rdate
