-- uses: manager_quarters
SELECT mgrno, rdate, last_report FROM manager_quarters
