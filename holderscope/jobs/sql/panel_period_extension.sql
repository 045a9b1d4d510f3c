-- uses: ownership_panel, held
-- The shorter period has the holdings whose report date and vintage both lie within it.
WITH counts AS (
    SELECT
        permno,
        rdate,
        count(*) AS owners,
        count(*) - sum(first_report) AS established,
        count(*) - sum(last_report) AS continuing,
        max(num_inst) AS filers
    FROM held
    WHERE greatest(rdate, fdate) <= DATE '2024-12-31'
    GROUP BY permno, rdate
), published AS (
    SELECT
        permno,
        rdate,
        owners,
        (established - lag(continuing) OVER history) / lag(filers) OVER history AS breadth
    FROM counts
    WINDOW history AS (PARTITION BY permno ORDER BY rdate)
)
SELECT
    ownership_panel.*,
    CASE
        WHEN rdate > DATE '2024-12-31' THEN 'inserted'
        WHEN owners IS DISTINCT FROM numowners OR breadth IS DISTINCT FROM dbreadth THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM ownership_panel LEFT JOIN published USING (permno, rdate)
