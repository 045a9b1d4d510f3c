-- uses: held, market_spine
WITH codes AS (
    UNPIVOT manager_classes
    ON type, tqi, p_tqi, isc, p_isc, gsc, p_gsc, tax, p_tax INTO NAME trait VALUE trait_code
), listed AS MATERIALIZED (
    SELECT permno, rdate, mgrno, year(rdate) AS year, shares_adj, m.tso
    FROM held JOIN market_spine m USING (permno, rdate)
)
SELECT
    permno,
    rdate,
    trait,
    trait_code,
    count(DISTINCT mgrno) AS owner_count,
    sum(shares_adj) / tso AS io_ratio
FROM listed JOIN codes USING (mgrno, year)
GROUP BY permno, rdate, trait, trait_code, tso
