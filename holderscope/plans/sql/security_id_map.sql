-- uses: code_pairs
SELECT
    cusip AS ncusip,
    permno,
    count(*) OVER (PARTITION BY cusip) AS securities_for_code,
    count(*) OVER (PARTITION BY permno) AS codes_for_security
FROM code_pairs
