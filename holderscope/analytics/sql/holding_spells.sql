-- uses: held_at_quarter_ends
WITH starts AS (
    SELECT h.mgrno, h.permno, h.rdate AS start_rdate
    FROM held_at_quarter_ends h
    ANTI JOIN held_at_quarter_ends e
        ON e.mgrno = h.mgrno AND e.permno = h.permno AND e.next_rdate = h.rdate
)
SELECT
    h.mgrno,
    h.permno,
    start_rdate,
    max(rdate) AS end_rdate,
    count(*)::INTEGER AS quarter_count,
    max(shares_adj) AS peak_shares
FROM held_at_quarter_ends h
ASOF JOIN starts s ON h.mgrno = s.mgrno AND h.permno = s.permno AND h.rdate >= s.start_rdate
GROUP BY ALL
