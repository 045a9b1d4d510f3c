-- uses: manager_portfolios, manager_turnover
SELECT
    mgrno,
    year(rdate)::INTEGER AS year,
    count(*)::INTEGER AS quarter_count,
    avg(ln(holding_count)) AS log_holdings,
    avg(ln(mean_stake)) AS log_stake,
    avg(weight_hhi) AS weight_hhi,
    avg(block_weight) AS block_weight,
    avg(turnover) AS turnover,
    avg(exit_rate) AS exit_rate
FROM manager_portfolios JOIN manager_turnover USING (mgrno, rdate)
GROUP BY ALL
