-- uses: held_at_quarter_ends
WITH earlier AS (
    SELECT mgrno, next_rdate AS rdate, permno, shares_adj FROM held_at_quarter_ends
), comparable AS (
    SELECT mgrno, rdate FROM earlier INTERSECT SELECT mgrno, rdate FROM held_at_quarter_ends
), paired AS (
    SELECT
        mgrno,
        rdate,
        permno,
        coalesce(earlier.shares_adj, 0) AS shares_before,
        coalesce(later.shares_adj, 0) AS shares_now
    FROM earlier FULL JOIN held_at_quarter_ends later USING (mgrno, rdate, permno)
)
SELECT
    *,
    CASE
        WHEN shares_before = 0 THEN 'opened'
        WHEN shares_now = 0 THEN 'closed'
        WHEN shares_now > shares_before THEN 'increased'
        WHEN shares_now < shares_before THEN 'decreased'
        ELSE 'unchanged'
    END AS trade_type
FROM paired SEMI JOIN comparable USING (mgrno, rdate)
