-- uses: common_stock_quotes
SELECT
    permno,
    mthcaldt,
    abs(mthprc) * shrout / 1000 AS raw_me,
    mthcumfacshr / nullif(mthcumfacpr, 0) - 1 AS drift
FROM common_stock_quotes
