SELECT gene, count(DISTINCT scores) AS n_versions, count(DISTINCT pid) AS n_pedigrees FROM (
  SELECT g.gene, m.pid, coalesce(CAST(CASE WHEN regexp_full_match(g.pLI_exac, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.pLI_exac AS DOUBLE) END AS VARCHAR), '<null>') || '|' || coalesce(CAST(CASE WHEN regexp_full_match(g.pLI_gnomad, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.pLI_gnomad AS DOUBLE) END AS VARCHAR), '<null>') || '|' || coalesce(CAST(CASE WHEN regexp_full_match(g.max_transcript_length, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(g.max_transcript_length AS DOUBLE) = floor(CAST(g.max_transcript_length AS DOUBLE)) THEN CAST(CAST(g.max_transcript_length AS DOUBLE) AS BIGINT) END AS VARCHAR), '<null>') || '|' || coalesce(CAST(CASE WHEN regexp_full_match(g.GDI_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.GDI_score AS DOUBLE) END AS VARCHAR), '<null>') || '|' || coalesce(CAST(CASE WHEN regexp_full_match(g.GDI_phred, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.GDI_phred AS DOUBLE) END AS VARCHAR), '<null>') || '|' || coalesce(CAST(CASE WHEN regexp_full_match(g.EDS, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.EDS AS DOUBLE) END AS VARCHAR), '<null>') || '|' || coalesce(CAST(CASE WHEN regexp_full_match(g.RVIS, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.RVIS AS DOUBLE) END AS VARCHAR), '<null>') AS scores
  FROM gene_complete g JOIN valid_manifest m ON g.source_file = m.gene_file)
GROUP BY gene HAVING count(DISTINCT scores) > 1
