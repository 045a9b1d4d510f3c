-- uses: market_observations
SELECT permno, mthcaldt, p FROM market_observations
