-- uses: base_panel, held, class_file_load
WITH by_class AS (
    SELECT
        permno,
        rdate,
        sum(shares_adj) FILTER (tqi = 'DED') AS ded,
        sum(shares_adj) FILTER (tqi = 'QIX') AS qix,
        sum(shares_adj) FILTER (tqi = 'TRA') AS tra
    FROM held h JOIN class_file_load c ON c.mgrno = h.mgrno AND c.year = year(h.rdate)
    GROUP BY permno, rdate
)
SELECT
    base_panel.*,
    coalesce(ded / tso, 0) AS io_ded,
    coalesce(qix / tso, 0) AS io_qix,
    coalesce(tra / tso, 0) AS io_tra
FROM base_panel LEFT JOIN by_class USING (permno, rdate)
