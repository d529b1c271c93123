, carried AS (
  SELECT DISTINCT chr, start, "end", var_type, pid FROM vars_wide
  WHERE var_type IN ('DEL', 'DUP', 'INS', 'INV', 'DEL:MEI') AND "end" >= start
)
SELECT a.chr, a.start, a."end", a.var_type,
  count(DISTINCT b.pid) FILTER (WHERE b.start = a.start AND b."end" = a."end") AS n_same,
  count(DISTINCT b.pid) AS n_matching,
  count(DISTINCT b.pid) / (SELECT count(*) FROM family) AS share
FROM (SELECT DISTINCT chr, start, "end", var_type FROM carried) a
JOIN carried b ON b.chr = a.chr AND b.var_type = a.var_type
  AND least(a."end", b."end") - greatest(a.start, b.start) + 1 >= 0.5 * (a."end" - a.start + 1)
  AND least(a."end", b."end") - greatest(a.start, b.start) + 1 >= 0.5 * (b."end" - b.start + 1)
GROUP BY ALL
