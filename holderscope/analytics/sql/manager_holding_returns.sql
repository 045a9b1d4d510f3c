-- uses: valued_holdings, quarterly_returns
SELECT
    mgrno,
    rdate,
    count(next_return) AS covered_count,
    sum(if(next_return IS NULL, 0, weight)) AS covered_weight,
    sum(weight * (1 + next_return)) / covered_weight AS gross_return
FROM valued_holdings v LEFT JOIN quarterly_returns r ON r.permno = v.permno AND r.qdate = v.rdate
GROUP BY mgrno, rdate
