SELECT * REPLACE (
    if(isnan(shrout), NULL, shrout) AS shrout,
    if(isnan(mthprc), NULL, mthprc) AS mthprc,
    if(isnan(mthcumfacpr), NULL, mthcumfacpr) AS mthcumfacpr,
    if(isnan(mthcumfacshr), NULL, mthcumfacshr) AS mthcumfacshr
)
FROM market_monthly
