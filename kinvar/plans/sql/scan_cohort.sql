SELECT m.manifest_line, m.pid, m.n_affected AS tot_aff, v.source_file, v.line_no, v.rec_id
FROM var_complete v JOIN valid_manifest m ON v.source_file = m.variant_file
