-- uses: market_quarterly
SELECT permno, qdate AS rdate, cfacshr, p, tso, me FROM market_quarterly WHERE tso > 0
