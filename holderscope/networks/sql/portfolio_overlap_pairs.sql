-- uses: held
WITH members AS MATERIALIZED (
    SELECT rdate, mgrno, permno, count(*) OVER (PARTITION BY rdate, mgrno) AS n
    FROM held
    QUALIFY n >= 10
)
SELECT
    rdate,
    a.mgrno AS mgrno_a,
    b.mgrno AS mgrno_b,
    count(*) AS shared_count,
    a.n + b.n - shared_count AS union_count,
    shared_count / union_count AS jaccard
FROM members a JOIN members b USING (rdate, permno)
WHERE a.mgrno < b.mgrno
GROUP BY rdate, a.mgrno, b.mgrno, a.n, b.n
HAVING shared_count >= 10 AND jaccard >= 0.5
