-- uses: position_changes
WITH trades AS (
    SELECT mgrno, permno, rdate, (trade_type IN ('opened', 'increased'))::INTEGER AS direction
    FROM position_changes
    WHERE trade_type <> 'unchanged'
), demands AS (
    SELECT permno, rdate, count(*) AS n, avg(direction) AS demand
    FROM trades
    GROUP BY permno, rdate
    HAVING n >= 5
), paired AS (
    SELECT a.permno, a.rdate, b.rdate AS past_rdate, a.n, b.n AS past_n, a.demand, b.demand AS past
    FROM demands a JOIN demands b ON a.permno = b.permno AND a.rdate = last_day(b.rdate + 80)
), dates AS (
    SELECT
        rdate,
        count(*) AS security_count,
        min(demand) < max(demand) AND min(past) < max(past) AS varies,
        if(varies, corr(demand, past), NULL) AS persistence,
        avg(demand) AS m,
        avg(past) AS past_m,
        stddev_pop(demand) AS s,
        stddev_pop(past) AS past_s
    FROM paired
    GROUP BY rdate
), own AS (
    SELECT
        p.rdate,
        sum((a.direction - m) / (n * s) * (b.direction - past_m) / (past_n * past_s)) AS total
    FROM paired p
    JOIN dates d ON d.rdate = p.rdate AND varies
    JOIN trades a ON a.permno = p.permno AND a.rdate = p.rdate
    JOIN trades b ON b.permno = p.permno AND b.rdate = p.past_rdate AND b.mgrno = a.mgrno
    GROUP BY p.rdate
)
SELECT
    rdate,
    security_count,
    persistence,
    if(varies, coalesce(total, 0) / security_count, NULL) AS own_part,
    persistence - own_part AS others_part
FROM dates LEFT JOIN own USING (rdate)
