-- uses: report_sequence
SELECT mgrno, rdate, quarter_index FROM report_sequence
