SELECT DISTINCT mgrno, rdate, fdate, mgrname FROM filings
