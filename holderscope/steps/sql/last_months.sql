-- uses: market_observations
SELECT DISTINCT ON (permno, qdate) *
FROM market_observations
ORDER BY mthcaldt DESC, tso DESC NULLS LAST, p DESC NULLS LAST, cfacshr DESC NULLS LAST
