-- uses: market_month_ends, base_panel
SELECT m.permno, mdate, rdate, numowners, ior, ioc_hhi, dbreadth
FROM market_month_ends m ASOF LEFT JOIN base_panel p ON m.permno = p.permno AND mdate - 45 >= rdate
