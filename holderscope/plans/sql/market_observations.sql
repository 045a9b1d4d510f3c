-- uses: common_stock_quotes
SELECT
    permno,
    last_day(make_date(year(mthcaldt), 3 * quarter(mthcaldt), 1)) AS qdate,
    mthcaldt,
    mthcumfacshr AS cfacshr,
    abs(mthprc) / nullif(mthcumfacpr, 0) AS p,
    shrout * mthcumfacshr * 1000 AS tso,
    p * tso / 1000000 AS me
FROM common_stock_quotes
WHERE permno IS NOT NULL
