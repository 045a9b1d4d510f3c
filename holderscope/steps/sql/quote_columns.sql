-- uses: typed_market_rows
SELECT permno, mthcaldt, shrout, mthprc, mthcumfacpr, mthcumfacshr FROM typed_market_rows
