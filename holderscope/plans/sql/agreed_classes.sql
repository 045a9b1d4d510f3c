SELECT mgrno, year, min(tqi) AS tqi
FROM manager_classes
WHERE mgrno IS NOT NULL AND year IS NOT NULL AND tqi IN ('DED', 'QIX', 'TRA')
GROUP BY mgrno, year
HAVING count(DISTINCT tqi) = 1
