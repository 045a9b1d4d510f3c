-- uses: dated_filings
WITH labelled AS (
    SELECT
        mgrno,
        rdate,
        4 * year(rdate) + quarter(rdate) AS q,
        q - dense_rank() OVER (PARTITION BY mgrno ORDER BY q) AS run
    FROM dated_filings
)
SELECT
    mgrno,
    min(rdate) AS start_rdate,
    max(rdate) AS end_rdate,
    count(DISTINCT q)::INTEGER AS quarter_count,
    count(*) AS filing_count
FROM labelled
GROUP BY mgrno, run
