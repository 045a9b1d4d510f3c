-- uses: market_month_ends
WITH months AS (FROM market_month_ends WHERE cfacshr > 0)
SELECT
    m.permno,
    m.mdate,
    e.mdate AS previous_mdate,
    e.cfacshr / m.cfacshr AS split_ratio,
    if(m.tso > 0 AND e.tso > 0, m.tso / e.tso, NULL) AS tso_ratio
FROM months m ASOF JOIN months e ON m.permno = e.permno AND m.mdate > e.mdate
WHERE m.cfacshr <> e.cfacshr
