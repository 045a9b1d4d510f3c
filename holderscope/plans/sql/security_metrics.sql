-- uses: held, breadth_components
WITH sums AS (
    SELECT permno, rdate, sum(shares_adj) AS io_total, sum(shares_adj * shares_adj) AS io_ss
    FROM held
    GROUP BY permno, rdate
)
SELECT
    permno,
    rdate,
    numowners,
    io_total,
    io_ss / (io_total * io_total) AS ioc_hhi,
    (numowners - newinst - lag_d_owner) / lag_numinst AS dbreadth
FROM sums JOIN breadth_components USING (permno, rdate)
