-- uses: valued_holdings
SELECT
    mgrno,
    rdate,
    count(*) AS holding_count,
    sum(value_usd) AS portfolio_value,
    sum(weight * weight) AS weight_hhi,
    list_sum(max(weight, 10)) AS top10_weight,
    avg(stake) AS mean_stake,
    sum(if(stake >= 0.05, weight, 0)) AS block_weight
FROM valued_holdings
GROUP BY mgrno, rdate
