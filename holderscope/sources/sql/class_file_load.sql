WITH lines AS (
    SELECT regexp_extract_all(raw_line, '[^ \t\r\n]+') AS f FROM class_file_lines
), fields AS (
    SELECT f, list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), x, NULL)) AS n
    FROM lines
    WHERE len(f) > 0
)
SELECT
    try_cast(n[1] AS BIGINT) AS mgrno,
    try_cast(n[2] AS INTEGER) AS mgrver,
    try_cast(n[3] AS BIGINT) AS permkey,
    try_cast(n[4] AS INTEGER) AS year,
    nullif(f[5], '.') AS type,
    nullif(f[6], '.') AS tqi,
    nullif(f[7], '.') AS p_tqi,
    nullif(f[8], '.') AS isc,
    nullif(f[9], '.') AS p_isc,
    nullif(f[10], '.') AS gsc,
    nullif(f[11], '.') AS p_gsc,
    nullif(f[12], '.') AS tax,
    nullif(f[13], '.') AS p_tax
FROM fields
