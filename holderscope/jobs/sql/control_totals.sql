-- uses: market_quarterly, adjusted_holdings, base_panel
WITH saved AS (
    SELECT 'market_quarterly' AS output_name, qdate AS as_of, tso AS amount FROM market_quarterly
    UNION ALL SELECT 'adjusted_holdings', rdate, shares_adj FROM adjusted_holdings
    UNION ALL SELECT 'ownership_panel', rdate, ior FROM base_panel
)
SELECT output_name, as_of, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM saved
GROUP BY output_name, as_of
