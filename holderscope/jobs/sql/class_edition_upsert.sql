-- uses: class_file_load
WITH merged AS (
    SELECT *, 'kept' AS change_type FROM manager_classes ANTI JOIN class_file_load USING (mgrno, year)
    UNION ALL
    SELECT *, 'replaced' FROM class_file_load SEMI JOIN manager_classes USING (mgrno, year)
    UNION ALL
    SELECT *, 'added' FROM class_file_load ANTI JOIN manager_classes USING (mgrno, year)
)
SELECT * FROM merged WHERE mgrno IS NOT NULL AND year IS NOT NULL
