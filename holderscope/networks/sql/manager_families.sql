-- uses: named_filings
WITH RECURSIVE marks AS (
    SELECT mgrno, 'name ' || name AS mark FROM named_filings
    UNION
    SELECT mgrno, 'key ' || permkey FROM manager_classes WHERE mgrno IS NOT NULL
), spokes AS (
    SELECT mgrno, min(mgrno) OVER (PARTITION BY mark) AS hub FROM marks WHERE mark IS NOT NULL
), links(here, there) AS (
    SELECT mgrno, hub FROM spokes UNION SELECT hub, mgrno FROM spokes
), reach(mgrno, origin) AS (
    SELECT mgrno, mgrno FROM marks
    UNION
    SELECT there, origin FROM reach JOIN links ON here = mgrno WHERE origin < there
), families AS (
    SELECT mgrno, min(origin) AS family_mgrno FROM reach GROUP BY mgrno
)
SELECT *, count(*) OVER (PARTITION BY family_mgrno) AS family_size FROM families
