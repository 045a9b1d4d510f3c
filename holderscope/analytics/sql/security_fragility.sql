-- uses: valued_holdings, manager_portfolios, manager_holding_returns
WITH flows AS (
    SELECT
        later.mgrno,
        later.rdate AS day,
        later.portfolio_value / (earlier.portfolio_value * gross_return) - 1 AS flow
    FROM manager_portfolios earlier
    JOIN manager_holding_returns USING (mgrno, rdate)
    JOIN manager_portfolios later
        ON later.mgrno = earlier.mgrno AND later.rdate = last_day(earlier.rdate + 80)
), spans AS (
    SELECT permno, rdate, mgrno, stake, last_day(rdate - to_months(3 * back::INTEGER)) AS day
    FROM valued_holdings, range(8) steps(back)
), exposed AS (
    SELECT permno, rdate, mgrno, day, stake * coalesce(flow, 0) AS push
    FROM spans LEFT JOIN flows USING (mgrno, day)
    WHERE day >= DATE '2020-06-30'
), together AS (
    SELECT permno, rdate, count(*) AS days, var_samp(pressure) AS fragility
    FROM (SELECT permno, rdate, sum(push) AS pressure FROM exposed GROUP BY permno, rdate, day)
    GROUP BY permno, rdate
), apart AS (
    SELECT permno, rdate, sum(spread) AS independent_fragility
    FROM (SELECT permno, rdate, var_samp(push) AS spread FROM exposed GROUP BY permno, rdate, mgrno)
    GROUP BY permno, rdate
)
SELECT permno, rdate, coalesce(days, 0)::INTEGER AS quarter_count, fragility, independent_fragility
FROM (SELECT DISTINCT permno, rdate FROM valued_holdings)
LEFT JOIN together USING (permno, rdate)
LEFT JOIN apart USING (permno, rdate)
