, carriers AS (
SELECT DISTINCT r.pid, r.gene
FROM rare_annotated r
WHERE r.het_aff = r.tot_aff AND r.het_unaff = 0
  AND (
    (r.consequence IN ('enhancer_variant', 'silencer_variant', 'insulator_variant', 'bivalent_variant') AND r.ReMM_score >= 0.8)
    OR r.LinSight >= 0.5
    OR r.var_type IN ('DEL', 'DUP', 'INS', 'INV')
    OR (r.consequence IN ('synonymous_variant', 'intron_variant', 'splice_region_variant') AND r.SpliceAI_SNP_SpliceAI_max >= 0.5)
    OR r.SpliceAI_INDEL_SpliceAI_max >= 0.5
    OR (r.consequence = 'missense_variant' AND r.CADD_PhredScore >= 20)
    OR r.consequence IN ('frameshift_variant', 'splice_acceptor_variant', 'splice_donor_variant', 'stop_gained', 'start_lost', 'stop_lost'))
),
groups AS (
  SELECT count(*) AS everyone, count(*) FILTER (WHERE upper(pid) LIKE '%VHL%') AS members FROM family
),
genes_carried AS (
  SELECT gene, count(*) FILTER (WHERE upper(pid) LIKE '%VHL%') AS n_group,
    count(*) FILTER (WHERE upper(pid) NOT LIKE '%VHL%') AS n_others
  FROM carriers GROUP BY gene
),
tested AS (
  SELECT gene, n_group, n_others, round(least(1, (
    SELECT sum(exp(
      lgamma(members + 1) - lgamma(k + 1) - lgamma(members - k + 1)
      + lgamma(everyone - members + 1) - lgamma(n_group + n_others - k + 1) - lgamma(everyone - members - n_group - n_others + k + 1)
      - lgamma(everyone + 1) + lgamma(n_group + n_others + 1) + lgamma(everyone - n_group - n_others + 1)))
    FROM (SELECT unnest(range(n_group, least(members, n_group + n_others) + 1)) AS k)
    WHERE everyone - members - n_group - n_others + k >= 0)), 13) AS p_value
  FROM genes_carried, groups
)
SELECT gene, n_group, n_others, p_value,
  (SELECT least(1, min(u.p_value * (SELECT count(*) FROM tested) / (SELECT count(*) FROM tested w WHERE w.p_value <= u.p_value)))
   FROM tested u WHERE u.p_value >= t.p_value) AS q_value
FROM tested t
