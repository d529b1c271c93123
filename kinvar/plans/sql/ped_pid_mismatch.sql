SELECT m.manifest_line, m.pid AS pedigree, p.line_no, p.pid, lower(p.pid) = lower(m.pid) AS same_ignoring_case
FROM ped_complete p JOIN valid_manifest m ON p.source_file = m.pedigree_file
WHERE p.pid <> m.pid
