-- uses: valued_holdings, manager_turnover
WITH churn AS (
    SELECT v.mgrno, v.rdate, avg(turnover) AS churn
    FROM (SELECT DISTINCT mgrno, rdate FROM valued_holdings) v
    JOIN manager_turnover t
        ON t.mgrno = v.mgrno AND date_diff('quarter', t.rdate, v.rdate) BETWEEN 0 AND 3
    GROUP BY v.mgrno, v.rdate
)
SELECT
    permno,
    rdate,
    count(churn.churn) AS rated_owners,
    sum(churn.churn * shares_adj) / sum(shares_adj) FILTER (churn.churn IS NOT NULL)
        AS holder_turnover
FROM valued_holdings LEFT JOIN churn USING (mgrno, rdate)
GROUP BY permno, rdate
