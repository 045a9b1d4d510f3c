-- uses: market_observations
SELECT permno, mthcaldt, qdate FROM market_observations
