-- uses: base_panel, split_events
WITH splits AS (
    SELECT permno, date_trunc('quarter', mdate)::DATE - 1 AS rdate, max(split_ratio) AS ratio
    FROM split_events
    GROUP BY ALL
), eligible AS (
    SELECT permno, rdate, me, ratio FROM base_panel LEFT JOIN splits USING (permno, rdate) WHERE me > 0
), pairs AS (
    SELECT e.permno, e.rdate, first(c.permno ORDER BY abs(c.me - e.me), c.permno) AS control_permno
    FROM eligible e JOIN eligible c ON c.rdate = e.rdate
    WHERE e.ratio >= 1.25 AND c.ratio IS NULL
    GROUP BY e.permno, e.rdate
), moves AS (
    SELECT
        base.permno,
        base.rdate,
        (date_diff('quarter', base.rdate, other.rdate) - 1)::INTEGER AS quarter_offset,
        coalesce(other.numowners, 0) - coalesce(base.numowners, 0) AS owners,
        other.ior - base.ior AS ior
    FROM base_panel base JOIN base_panel other USING (permno)
    WHERE abs(quarter_offset) <= 4
)
SELECT
    p.permno,
    last_day(p.rdate + 80) AS event_qdate,
    e.quarter_offset,
    control_permno,
    e.owners - c.owners AS owners_effect,
    e.ior - c.ior AS ior_effect
FROM pairs p
JOIN moves e ON e.permno = p.permno AND e.rdate = p.rdate
JOIN moves c ON c.permno = control_permno AND c.rdate = p.rdate AND c.quarter_offset = e.quarter_offset
