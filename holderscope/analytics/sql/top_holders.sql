-- uses: held
WITH ranked AS (
    SELECT
        permno,
        rdate,
        row_number() OVER (PARTITION BY permno, rdate ORDER BY shares_adj DESC, mgrno)::INTEGER
            AS holder_rank,
        mgrno,
        shares_adj,
        shares_adj / sum(shares_adj) OVER (PARTITION BY permno, rdate) AS holder_share
    FROM held
)
SELECT
    *, sum(holder_share) OVER (PARTITION BY permno, rdate ORDER BY holder_rank) AS cumulative_share
FROM ranked
WHERE holder_rank <= 10
