-- uses: market_spine, shares_by_class
SELECT * FROM market_spine LEFT JOIN shares_by_class USING (permno, rdate)
