-- uses: positive_positions, code_pairs, market_quarterly
WITH mapped AS MATERIALIZED (
    SELECT * FROM positive_positions JOIN code_pairs USING (cusip)
)
SELECT l.*, m.cfacshr, m.p, m.tso, m.me
FROM mapped l JOIN market_quarterly m ON m.permno = l.permno AND m.qdate = l.fdate
