-- uses: valued_holdings
WITH stakes AS (
    SELECT
        permno,
        rdate,
        stake,
        sum(stake) OVER (
            PARTITION BY mgrno, rdate
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS other_stakes
    FROM valued_holdings
)
SELECT
    permno,
    rdate,
    sum(stake * stake) AS stake_hhi,
    coalesce(sum(stake * other_stakes), 0) / stake_hhi
        / nullif(count(*) OVER (PARTITION BY rdate) - 1, 0) AS mean_profit_weight
FROM stakes
GROUP BY permno, rdate
