-- uses: manager_quarters, report_sequence
SELECT
    rdate,
    count(*) AS num_inst,
    count(*) FILTER (first_report = 1 AND seq_no = 1) AS first_time,
    count(*) FILTER (first_report = 1 AND seq_no > 1) AS returned,
    count(*) FILTER (last_report = 1 AND seq_from_end = 1) AS final_exits,
    count(*) FILTER (last_report = 1 AND seq_from_end > 1) AS paused
FROM manager_quarters JOIN report_sequence USING (mgrno, rdate)
GROUP BY rdate
