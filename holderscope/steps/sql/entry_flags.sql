-- uses: manager_quarters
SELECT mgrno, rdate, first_report FROM manager_quarters
