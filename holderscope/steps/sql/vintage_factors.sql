-- uses: market_quarterly
SELECT permno, qdate AS fdate, cfacshr, p, tso, me FROM market_quarterly
