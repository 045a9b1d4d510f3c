-- uses: held_at_quarter_ends
SELECT
    h.permno,
    h.rdate,
    h.mgrno,
    h.shares_adj,
    b.shares_adj AS shares_before,
    a.shares_adj AS shares_after,
    h.shares_adj / greatest(b.shares_adj, a.shares_adj) AS spike_ratio
FROM held_at_quarter_ends h
JOIN held_at_quarter_ends b ON b.permno = h.permno AND b.mgrno = h.mgrno AND b.next_rdate = h.rdate
JOIN held_at_quarter_ends a ON a.permno = h.permno AND a.mgrno = h.mgrno AND a.rdate = h.next_rdate
WHERE h.shares_adj >= 100 * greatest(b.shares_adj, a.shares_adj)
