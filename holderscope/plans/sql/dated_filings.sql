SELECT * FROM filings WHERE mgrno IS NOT NULL AND rdate IS NOT NULL AND fdate IS NOT NULL
