-- uses: typed_market_rows
SELECT permno, mthcaldt, shrout, mthprc, mthcumfacpr, mthcumfacshr
FROM typed_market_rows
WHERE mthcaldt BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
    AND sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM'
    AND usincflg = 'Y' AND issuertype IN ('ACOR', 'CORP')
