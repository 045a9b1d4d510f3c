-- uses: held
SELECT
    permno,
    rdate,
    count(*) AS numowners,
    max(num_inst) AS numinst,
    sum(first_report)::BIGINT AS newinst,
    sum(last_report)::BIGINT AS oldinst,
    sum(shares_adj) AS io_total,
    sum(shares_adj * shares_adj) AS io_ss
FROM held
GROUP BY permno, rdate
