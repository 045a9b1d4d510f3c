-- uses: typed_market_rows
SELECT * FROM typed_market_rows WHERE mthcaldt BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
