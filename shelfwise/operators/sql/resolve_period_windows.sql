SELECT report_date, CAST(n AS INTEGER) AS days, CAST(cur_start AS DATE) AS current_start,
       CAST(cur_end AS DATE) AS current_end, CAST(prev_start AS DATE) AS previous_start,
       CAST(prev_end AS DATE) AS previous_end
FROM report
