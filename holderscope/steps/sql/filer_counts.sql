-- uses: manager_quarters
SELECT mgrno, rdate, num_inst FROM manager_quarters
