WITH cells AS (
    SELECT
        'filings' AS table_name,
        unnest(['rdate', 'fdate', 'mgrno', 'mgrname']) AS column_name,
        unnest([rdate::VARCHAR, fdate::VARCHAR, mgrno::VARCHAR, mgrname]) AS cell
    FROM filings
    UNION ALL
    SELECT
        'positions',
        unnest(['fdate', 'cusip', 'mgrno', 'shares']),
        unnest([fdate::VARCHAR, cusip, mgrno::VARCHAR, if(isnan(shares), NULL, 0 - shares)::VARCHAR])
    FROM positions
    UNION ALL
    SELECT 'id_history', unnest(['ncusip', 'permno']), unnest([ncusip, permno::VARCHAR])
    FROM id_history
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY table_name, column_name
