-- uses: held
WITH counts AS (
    SELECT
        permno,
        rdate,
        count(*) AS numowners,
        max(num_inst) AS numinst,
        sum(first_report)::BIGINT AS newinst,
        sum(last_report)::BIGINT AS oldinst,
        numowners - oldinst AS d_owner
    FROM held
    GROUP BY permno, rdate
)
SELECT
    *,
    lag(rdate) OVER history AS lag_rdate,
    lag(numinst) OVER history AS lag_numinst,
    lag(d_owner) OVER history AS lag_d_owner,
    date_diff('quarter', lag_rdate, rdate)::INTEGER AS lag_quarters
FROM counts
WINDOW history AS (PARTITION BY permno ORDER BY rdate)
