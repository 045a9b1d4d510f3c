-- uses: code_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT a.permno AS here, b.permno AS there
    FROM code_pairs a JOIN code_pairs b USING (cusip)
), reach(permno, other) AS (
    SELECT permno, permno FROM id_history WHERE permno IS NOT NULL
    UNION
    SELECT permno, there FROM reach JOIN links ON here = other
)
SELECT
    reach.permno,
    min(other) AS root_permno,
    count(DISTINCT other) AS security_count,
    count(DISTINCT cusip) AS code_count
FROM reach LEFT JOIN code_pairs c ON c.permno = other
GROUP BY reach.permno
