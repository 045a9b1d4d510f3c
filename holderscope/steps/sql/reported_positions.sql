-- uses: positive_positions, manager_quarters
SELECT * FROM positive_positions JOIN manager_quarters USING (mgrno, fdate)
