-- uses: positive_positions, code_pairs
WITH unknown AS (
    SELECT
        cusip,
        count(*) AS position_count,
        count(DISTINCT mgrno) AS manager_count,
        min(fdate) AS first_fdate,
        max(fdate) AS last_fdate,
        translate(trim(cusip, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM positive_positions ANTI JOIN code_pairs USING (cusip)
    WHERE cusip IS NOT NULL
    GROUP BY cusip
)
SELECT
    * EXCLUDE (tidy),
    (SELECT max(c.cusip) FROM code_pairs c WHERE c.cusip = lpad(left(tidy, 8), 8, '0'))
        AS repaired_cusip
FROM unknown
