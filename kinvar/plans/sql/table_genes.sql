SELECT gene, pLI_exac, pLI_gnomad, max_transcript_length, GDI_score, GDI_phred, EDS, RVIS FROM (
  SELECT g.gene, m.manifest_line, g.line_no,
    CASE WHEN regexp_full_match(g.pLI_exac, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.pLI_exac AS DOUBLE) END AS pLI_exac,
    CASE WHEN regexp_full_match(g.pLI_gnomad, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.pLI_gnomad AS DOUBLE) END AS pLI_gnomad,
    CASE WHEN regexp_full_match(g.max_transcript_length, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(g.max_transcript_length AS DOUBLE) = floor(CAST(g.max_transcript_length AS DOUBLE)) THEN CAST(CAST(g.max_transcript_length AS DOUBLE) AS BIGINT) END AS max_transcript_length,
    CASE WHEN regexp_full_match(g.GDI_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.GDI_score AS DOUBLE) END AS GDI_score,
    CASE WHEN regexp_full_match(g.GDI_phred, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.GDI_phred AS DOUBLE) END AS GDI_phred,
    CASE WHEN regexp_full_match(g.EDS, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.EDS AS DOUBLE) END AS EDS,
    CASE WHEN regexp_full_match(g.RVIS, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.RVIS AS DOUBLE) END AS RVIS
  FROM gene_complete g JOIN valid_manifest m ON g.source_file = m.gene_file)
QUALIFY row_number() OVER (PARTITION BY gene ORDER BY manifest_line, line_no) = 1
