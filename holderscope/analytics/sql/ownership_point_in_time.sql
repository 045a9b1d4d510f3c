-- uses: held
WITH vintages AS (SELECT DISTINCT permno, rdate, fdate AS known_from FROM held)
SELECT
    permno,
    rdate,
    known_from,
    min(fdate) FILTER (fdate > known_from) AS known_until,
    count(*) FILTER (fdate <= known_from) AS numowners,
    sum(shares_adj) FILTER (fdate <= known_from) AS io_total
FROM vintages JOIN held USING (permno, rdate)
GROUP BY permno, rdate, known_from
