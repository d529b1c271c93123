"""Field lists of the input files and the stored tables.

Every input field is text.  Each variant-file field has a conversion kind:

* ``text``   - kept as written
* ``na``     - kept as written, except ``NA`` becomes NULL
* ``blank``  - kept as written, except ``NA`` and the empty string become NULL
* ``long``   - integer (whole-number decimals such as ``3.0`` accepted), else NULL
* ``double`` - floating point number, else NULL (``NA``, empty, ``NaN``, other text)
"""

from __future__ import annotations

# Names of the landed line tables, one per input file kind.
MANIFEST_TABLE = "pedigree_manifest"
PED_TABLE = "ped_lines"
GADO_TABLE = "gado_lines"
GENE_TABLE = "gene_lines"
VARIANT_TABLE = "variant_lines"
HEADER_TABLE = "variant_file_headers"
COMPHET_TABLE = "comphet_lines"

# Load order of a line: manifest position first, then position within the file.
LOAD_ORDER = ("manifest_line", "line_no")

# The five file kinds a manifest line names: kind -> (manifest column, line table).
FILE_KINDS = {
    "ped": ("pedigree_file", PED_TABLE),
    "gado": ("gado_file", GADO_TABLE),
    "genes": ("gene_file", GENE_TABLE),
    "vars": ("variant_file", VARIANT_TABLE),
    "comphet": ("comphet_file", COMPHET_TABLE),
}

MANIFEST_FILE_COLUMNS = ("pedigree_file", "gado_file", "gene_file", "variant_file", "comphet_file")

# File fields of each line table, in file order (all text).
PED_FIELDS = ("pid", "sample_id", "father_id", "mother_id", "sex", "affected")
GADO_FIELDS = ("probe_id", "gene", "rank", "zscore")
GENE_FIELDS = (
    "gene_id", "gene", "gado_zscore", "exomiser_gene_pheno_score", "hpo_terms",
    "disease_names", "inheritance", "pLI_exac", "pLI_gnomad", "max_transcript_length",
    "GDI_score", "GDI_phred", "EDS", "RVIS",
)
COMPHET_FIELDS = ("rec_id", "gene", "v1", "v2", "num_aff")

# Gene-level scores of the genes table and their types.
GENE_SCORES = (
    ("pLI_exac", "double"), ("pLI_gnomad", "double"), ("max_transcript_length", "long"),
    ("GDI_score", "double"), ("GDI_phred", "double"), ("EDS", "double"), ("RVIS", "double"),
)

# The 64 fixed variant-file fields with their conversion kind, in file order.
VARIANT_FIELDS = (
    ("rec_id", "text"), ("var_id", "text"), ("gene", "text"), ("chr", "text"),
    ("start", "long"), ("end", "long"), ("ref", "text"), ("alt", "text"),
    ("var_type", "text"), ("aa_change", "na"), ("known_ids", "na"),
    ("max_pop_af", "double"), ("cohort_af", "double"), ("cohort_calls", "long"),
    ("cohort_het", "long"), ("cohort_hom", "long"), ("reg_id", "na"),
    ("db_source", "text"), ("reg_type", "text"), ("closest_gene_dist", "long"),
    ("consequence", "text"), ("d_score", "double"), ("a_score", "double"),
    ("sup_rec", "long"), ("sup_dom", "long"), ("sup_dnm", "long"),
    ("sup_comphet_mum", "blank"), ("sup_comphet_dad", "blank"), ("num_hq_calls", "long"),
    ("hom_aff", "long"), ("hom_unaff", "long"), ("het_aff", "long"), ("het_unaff", "long"),
    ("CADD_PhredScore", "double"), ("CADD_RawScore", "double"), ("DANN_score", "double"),
    ("CCR_pct", "double"), ("LoF_tolerance", "double"), ("FIRE_score", "double"),
    ("LinSight", "double"), ("ReMM_score", "double"), ("dbscSNV_ada", "double"),
    ("dbscSNV_rf", "double"), ("PhyloP100", "double"), ("REVEL_score", "double"),
    ("ExPECTO_MAX_VALUE", "double"), ("NCBoost_score", "double"),
    ("dbNSFP_PP2_HDIV", "double"), ("dbNSFP_PP2_HVAR", "double"),
    ("SpliceAI_SNP_SpliceAI_max", "double"), ("SpliceAI_SNP_SpliceAI_DP", "double"),
    ("SpliceAI_INDEL_SpliceAI_max", "double"), ("SpliceAI_INDEL_SpliceAI_DP", "double"),
    ("MCAP_score", "double"), ("Reg_constraint", "double"),
    ("LowMappability", "long"), ("LowComplexity", "long"), ("SegDup", "long"),
    ("RefSeqReg", "long"), ("DNase", "long"), ("TFBS", "long"), ("PanelApp", "long"),
    ("TopVariableGenes", "long"), ("UCNE", "long"),
)
VARIANT_FIELD_NAMES = tuple(name for name, _ in VARIANT_FIELDS)
VARIANT_FIELD_KINDS = dict(VARIANT_FIELDS)

# Fields stored once per site (chr, start, ref, alt) in the split and normalized layouts.
SITE_FIELDS = (
    "chr", "start", "end", "ref", "alt", "var_type", "known_ids", "max_pop_af", "cohort_af",
    "cohort_calls", "cohort_het", "cohort_hom",
    "CADD_PhredScore", "CADD_RawScore", "DANN_score", "CCR_pct", "LoF_tolerance",
    "FIRE_score", "LinSight", "ReMM_score", "dbscSNV_ada", "dbscSNV_rf", "PhyloP100",
    "REVEL_score", "ExPECTO_MAX_VALUE", "NCBoost_score", "dbNSFP_PP2_HDIV",
    "dbNSFP_PP2_HVAR", "SpliceAI_SNP_SpliceAI_max", "SpliceAI_SNP_SpliceAI_DP",
    "SpliceAI_INDEL_SpliceAI_max", "SpliceAI_INDEL_SpliceAI_DP", "MCAP_score",
    "Reg_constraint", "LowMappability", "LowComplexity", "SegDup", "RefSeqReg", "DNase",
    "TFBS", "PanelApp", "TopVariableGenes", "UCNE",
)

# Fields stored once per pedigree and record.
RECORD_FIELDS = (
    "rec_id", "var_id", "gene", "aa_change", "reg_id", "db_source", "reg_type",
    "closest_gene_dist", "consequence", "d_score", "a_score", "sup_rec", "sup_dom",
    "sup_dnm", "sup_comphet_mum", "sup_comphet_dad", "num_hq_calls", "hom_aff",
    "hom_unaff", "het_aff", "het_unaff",
)

# Segregation counts computed upstream, stored per pedigree in the normalized layout.
SEGREGATION_COUNTS = (
    "sup_rec", "sup_dom", "sup_dnm", "num_hq_calls", "hom_aff", "hom_unaff", "het_aff",
    "het_unaff",
)

# Keys of the wide record table.
RECORD_KEYS = ("var_dbID", "var_uniqueID", "pid", "tot_aff")

# Columns a record query returns: keys, the first 33 fields and five scores used by
# the analyses.  Stored tables keep all 64 fields.
RECORD_COLUMNS = RECORD_KEYS + VARIANT_FIELD_NAMES[:33] + (
    "CADD_PhredScore", "SpliceAI_SNP_SpliceAI_max", "SpliceAI_INDEL_SpliceAI_max",
    "ReMM_score", "LinSight",
)

CONSEQUENCE_COLUMNS = (
    "var_dbID", "gene", "aa_change", "reg_id", "db_source", "reg_type",
    "closest_gene_dist", "consequence", "d_score", "a_score",
)

COMPHET_COLUMNS = ("var_dbID", "pid", "tot_aff", "gene", "v1", "v2", "num_aff")

# Table keys of the wide layout; a NULL key part equals another NULL.
WIDE_KEYS = {
    "family": ("pid",),
    "samples": ("pid", "sample_id"),
    "genes": ("gene",),
    "genes_hpo": ("pid", "gene"),
    "vars": ("var_dbID",),
    "comphet": ("var_dbID",),
    "genos": ("var_uniqueID", "sampleID"),
}

# Columns each stored table is clustered on, so lookups by pedigree and gene read few files.
CLUSTER_COLUMNS = {
    "family": ("pid",),
    "samples": ("pid",),
    "genes": ("gene",),
    "genes_hpo": ("pid", "gene"),
    "vars": ("pid", "gene"),
    "comphet": ("pid", "gene"),
    "genos": ("pid", "var_uniqueID"),
    "vars_scores": ("var_uniqueID",),
    "consequence": ("gene", "var_dbID"),
    "segregation": ("pid", "var_dbID"),
}
