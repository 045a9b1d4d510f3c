-- uses: adjusted_holdings, first_vintages
-- A report's first vintage, and so its positions, are the same in every table that has the report.
WITH starting_calendar AS (
    SELECT
        mgrno,
        rdate,
        coalesce(date_diff('quarter', lag(rdate) OVER history, rdate) > 1, true)::INTEGER AS entered,
        coalesce(date_diff('quarter', rdate, lead(rdate) OVER history) > 1, true)::INTEGER AS exited,
        count(*) OVER (PARTITION BY rdate) AS filers
    FROM first_vintages
    WHERE fdate <= DATE '2024-12-31'
    WINDOW history AS (PARTITION BY mgrno ORDER BY rdate)
)
SELECT
    adjusted_holdings.*,
    CASE
        WHEN filers IS NULL THEN 'inserted'
        WHEN entered = first_report AND exited = last_report AND filers = num_inst THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM adjusted_holdings LEFT JOIN starting_calendar USING (mgrno, rdate)
