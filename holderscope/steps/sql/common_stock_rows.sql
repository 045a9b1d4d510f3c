-- uses: typed_market_rows
SELECT *
FROM typed_market_rows
WHERE sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM'
    AND usincflg = 'Y' AND issuertype IN ('ACOR', 'CORP')
