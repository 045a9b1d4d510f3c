-- uses: market_observations
SELECT permno, last_day(mthcaldt) AS mdate, qdate, cfacshr, p, tso, me
FROM market_observations
QUALIFY 1 = row_number() OVER (
    PARTITION BY permno, mdate
    ORDER BY mthcaldt DESC, tso DESC NULLS LAST, p DESC NULLS LAST, cfacshr DESC NULLS LAST
)
