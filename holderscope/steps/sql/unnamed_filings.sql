SELECT mgrno, rdate, fdate FROM filings
