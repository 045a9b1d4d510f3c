-- uses: first_vintages
SELECT
    mgrno,
    rdate,
    fdate,
    row_number() OVER (PARTITION BY mgrno ORDER BY rdate)::INTEGER AS seq_no,
    row_number() OVER (PARTITION BY mgrno ORDER BY rdate DESC)::INTEGER AS seq_from_end,
    (4 * year(rdate) + quarter(rdate))::INTEGER AS quarter_index,
    date_diff('quarter', lag(rdate) OVER (PARTITION BY mgrno ORDER BY rdate), rdate)::INTEGER
        AS quarters_since_previous
FROM first_vintages
