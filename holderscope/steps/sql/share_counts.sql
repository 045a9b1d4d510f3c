-- uses: market_observations
SELECT permno, mthcaldt, tso FROM market_observations
