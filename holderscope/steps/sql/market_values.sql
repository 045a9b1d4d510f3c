-- uses: market_observations
SELECT permno, mthcaldt, me FROM market_observations
