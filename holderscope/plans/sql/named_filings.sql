WITH capitalised AS (
    SELECT *, translate(mgrname, 'abcdefghijklmnopqrstuvwxyz.,', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS raw
    FROM filings
)
SELECT mgrno, rdate, fdate, nullif(trim(regexp_replace(raw, ' +', ' ', 'g'), ' '), '') AS name
FROM capitalised
WHERE mgrno IS NOT NULL
