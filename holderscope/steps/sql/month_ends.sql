-- uses: market_observations
SELECT permno, mthcaldt, last_day(mthcaldt) AS mdate FROM market_observations
