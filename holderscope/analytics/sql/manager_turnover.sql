-- uses: position_changes, market_quarterly
WITH trades AS (
    SELECT c.*, coalesce(later.p, earlier.p) AS price, shares_now - shares_before AS change
    FROM position_changes c
    LEFT JOIN market_quarterly later
        ON later.permno = c.permno AND later.qdate = c.rdate AND later.p > 0
    LEFT JOIN market_quarterly earlier
        ON earlier.permno = c.permno AND last_day(earlier.qdate + 80) = c.rdate AND earlier.p > 0
)
SELECT
    mgrno,
    rdate,
    coalesce(sum(price * change) FILTER (change > 0), 0) AS bought_usd,
    coalesce(sum(price * -change) FILTER (change < 0), 0) AS sold_usd,
    (bought_usd + sold_usd) / sum(price * (shares_before + shares_now) / 2) AS turnover,
    count(*) FILTER (trade_type = 'closed') / count(*) FILTER (shares_before > 0) AS exit_rate
FROM trades
GROUP BY mgrno, rdate
