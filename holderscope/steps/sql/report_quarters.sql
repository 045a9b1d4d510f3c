-- uses: first_vintages
SELECT *, year(rdate)::INTEGER AS year, quarter(rdate)::INTEGER AS quarter FROM first_vintages
