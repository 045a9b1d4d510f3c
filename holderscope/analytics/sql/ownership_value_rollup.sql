-- uses: valued_holdings
WITH tags AS (
    SELECT DISTINCT ON (mgrno, year) mgrno, year, type, tqi
    FROM manager_classes
    ORDER BY mgrver DESC NULLS LAST, type NULLS LAST, tqi NULLS LAST
)
SELECT
    rdate,
    ['type_tqi', 'type', 'tqi', 'total'][1 + grouping(type, tqi)] AS breakdown,
    type,
    tqi,
    count(DISTINCT v.mgrno) AS manager_count,
    count(DISTINCT permno) AS security_count,
    sum(value_usd) AS value_usd
FROM valued_holdings v LEFT JOIN tags t ON t.mgrno = v.mgrno AND t.year = year(v.rdate)
GROUP BY rdate, CUBE (type, tqi)
