-- uses: market_quarterly, quarterly_returns, valued_holdings
WITH sortable AS (
    SELECT m.permno, m.qdate, m.me, m.p / e.p AS momentum
    FROM market_quarterly m
    JOIN market_quarterly e ON e.permno = m.permno AND e.qdate = m.qdate - INTERVAL 1 YEAR
    WHERE m.p > 0 AND m.tso > 0 AND e.p > 0
), sized AS (
    SELECT *, 5 * (rank() OVER (peers ORDER BY me) - 1) // count(*) OVER peers AS size_bin
    FROM sortable
    WINDOW peers AS (PARTITION BY qdate)
), cells AS (
    SELECT *, 5 * (rank() OVER (alike ORDER BY momentum) - 1) // count(*) OVER alike AS momentum_bin
    FROM sized
    WINDOW alike AS (PARTITION BY qdate, size_bin)
), covered AS (
    SELECT
        permno,
        qdate AS rdate,
        next_return,
        sum(me * next_return) OVER cell / sum(me) OVER cell AS benchmark
    FROM cells JOIN quarterly_returns USING (permno, qdate)
    WHERE next_return IS NOT NULL
    WINDOW cell AS (PARTITION BY qdate, size_bin, momentum_bin)
)
SELECT
    mgrno,
    rdate,
    sum(weight) AS covered_weight,
    sum(weight * benchmark) / covered_weight AS style_return,
    sum(weight * (next_return - benchmark)) / covered_weight AS selection_return
FROM valued_holdings JOIN covered USING (permno, rdate)
GROUP BY mgrno, rdate
