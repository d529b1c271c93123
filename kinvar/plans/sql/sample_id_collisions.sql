SELECT sample_id, count(DISTINCT pid) AS n_pedigrees, first(pid ORDER BY manifest_line, line_no) AS first_pid
FROM samples_ordered GROUP BY sample_id HAVING count(DISTINCT pid) > 1
