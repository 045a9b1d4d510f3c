-- uses: manager_quarters, code_pairs, market_quarterly
WITH listed AS MATERIALIZED (
    SELECT cusip, qdate FROM code_pairs JOIN market_quarterly USING (permno)
), outcomes AS (
    SELECT
        fdate,
        CASE
            WHEN mgrno IS NULL OR fdate IS NULL OR cusip IS NULL THEN 'null_key'
            WHEN shares IS NULL OR isnan(shares) OR shares <= 0 THEN 'bad_shares'
            WHEN NOT EXISTS (FROM manager_quarters q WHERE q.mgrno = p.mgrno AND q.fdate = p.fdate)
                THEN 'no_report'
            WHEN NOT EXISTS (FROM code_pairs c WHERE c.cusip = p.cusip) THEN 'unmapped'
            WHEN NOT EXISTS (FROM listed l WHERE l.cusip = p.cusip AND l.qdate = p.fdate)
                THEN 'no_market'
            ELSE 'matched'
        END AS outcome
    FROM positions p
)
SELECT fdate, outcome, count(*) AS position_count FROM outcomes GROUP BY fdate, outcome
