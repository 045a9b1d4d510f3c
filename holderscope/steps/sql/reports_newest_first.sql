-- uses: first_vintages
SELECT * FROM first_vintages ORDER BY mgrno, rdate DESC
