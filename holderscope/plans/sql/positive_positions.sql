SELECT mgrno, fdate, cusip, shares FROM positions WHERE shares > 0 AND NOT isnan(shares)
