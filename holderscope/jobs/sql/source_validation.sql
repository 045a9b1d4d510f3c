WITH checks AS (
    SELECT 'market_key' AS rule_name, permno IS NULL OR mthcaldt IS NULL AS failed FROM market_monthly
    UNION ALL
    SELECT 'market_price', mthprc IS NULL OR isnan(mthprc) OR mthprc = 0 FROM market_monthly
    UNION ALL
    SELECT 'market_shares', shrout IS NULL OR isnan(shrout) OR shrout <= 0 FROM market_monthly
    UNION ALL
    SELECT
        'market_factor',
        (mthcumfacpr > 0 AND mthcumfacshr > 0 AND NOT isnan(mthcumfacpr + mthcumfacshr)) IS NOT TRUE
    FROM market_monthly
    UNION ALL
    SELECT 'filing_key', mgrno IS NULL OR rdate IS NULL OR fdate IS NULL FROM filings
    UNION ALL
    SELECT
        'filing_quarter_end',
        quarter(rdate + 1) = quarter(rdate) OR quarter(fdate + 1) = quarter(fdate)
    FROM filings
    UNION ALL
    SELECT 'filing_order', fdate < rdate FROM filings
    UNION ALL
    SELECT 'position_key', mgrno IS NULL OR fdate IS NULL OR cusip IS NULL FROM positions
    UNION ALL
    SELECT 'position_shares', shares IS NULL OR isnan(shares) OR shares <= 0 FROM positions
    UNION ALL
    SELECT 'position_cusip', NOT regexp_full_match(cusip, '[0-9A-Z]{8}') FROM positions
    UNION ALL
    SELECT 'id_key', permno IS NULL OR ncusip IS NULL FROM id_history
    UNION ALL
    SELECT 'class_key', mgrno IS NULL OR year IS NULL FROM manager_classes
)
SELECT rule_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM checks
GROUP BY rule_name
