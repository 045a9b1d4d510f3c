-- uses: held, market_spine
WITH stakes AS (
    SELECT permno, rdate, coalesce(shares_adj / m.tso, 0) AS stake
    FROM market_spine m LEFT JOIN held USING (permno, rdate)
)
SELECT
    permno,
    rdate,
    count(*) FILTER (stake >= 0.05) AS block_count,
    sum(if(stake >= 0.05, stake, 0)) AS block_ratio,
    max(stake) AS largest_stake
FROM stakes
GROUP BY permno, rdate
