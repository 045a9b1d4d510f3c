-- uses: agreed_classes
SELECT
    a.year AS from_year,
    a.tqi AS from_class,
    b.tqi AS to_class,
    count(*) AS manager_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.tqi) AS transition_share
FROM agreed_classes a JOIN agreed_classes b ON b.mgrno = a.mgrno AND b.year = a.year::BIGINT + 1
GROUP BY a.year, a.tqi, b.tqi
