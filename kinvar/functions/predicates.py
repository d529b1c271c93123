"""Variant and pair predicates.

Each predicate returns a boolean Column with SQL three-valued logic: a NULL in a
compared column makes the test NULL, which a ``where`` drops.  Use
:func:`holds` to turn a predicate into a definite flag for storage.
Consequence and gene tests compare exact text, so a joined term such as
``a&b`` matches no set member.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinvar.functions.convert import ascii_lower

# Consequence terms of variants in regulatory elements.
REGULATORY = ("enhancer_variant", "silencer_variant", "insulator_variant", "bivalent_variant")

# Structural variant types.
SV_TYPES = ("DEL", "DUP", "INS", "INV", "DEL:MEI")

# Non-coding or synonymous consequences where a splice effect matters.
SPLICE_CONTEXT = (
    "splice_acceptor_variant", "splice_donor_variant", "5_prime_UTR_variant",
    "promoter_variant", "intron_variant", "synonymous_variant",
    "non_coding_transcript_exon_variant", "splice_region_variant",
)

# Coding consequences accepted as the partner of a splice variant in a pair.
CODING_FOR_SPLICE = (
    "stop_gained", "frameshift_variant", "exonic_sv", "missense_variant", "start_lost",
    "stop_lost",
)

# Coding or splice-site consequences accepted as the partner of a structural variant.
CODING_FOR_SV = (
    "stop_gained", "frameshift_variant", "missense_variant", "start_lost", "stop_lost",
    "splice_acceptor_variant", "splice_donor_variant",
)

# Loss-of-function consequences.
LOSS_OF_FUNCTION = (
    "frameshift_variant", "splice_acceptor_variant", "splice_donor_variant", "stop_gained",
    "start_lost", "stop_lost",
)

# Developmental-disorder gene panel (28 genes).
DDD_PANEL = (
    "AP2S1", "ARF1", "ARHGAP35", "ATP6V0A1", "DDX23", "DSP", "FBXW7", "GIGYF1", "GNB2",
    "H3F3A", "HNRNPD", "KCNK3", "MFN2", "MIB1", "MMGT1", "MSL2", "PRKAR1B", "PRPF8",
    "PSMC5", "RAB14", "SATB1", "SPEN", "SRRM2", "TCF7L2", "TFE3", "U2AF2", "UPF1", "ZFHX4",
)

# Structural types of the group rules; mobile-element deletions are not among them.
GROUP_SV_TYPES = ("DEL", "DUP", "INS", "INV")

# Consequences of group rule 4 (splice-affecting SNVs outside coding changes).
GROUP_SPLICE_SNP_CONTEXT = ("synonymous_variant", "intron_variant", "splice_region_variant")

# Rarity cut-offs: population allele frequency and cohort allele frequency, both strict.
MAX_POP_AF = 0.01
MAX_COHORT_AF = 0.05
# SpliceAI delta score that counts as a splice hit.
SPLICE_CUTOFF = 0.6
# De novo tests need at least a trio and a site seen heterozygous in few cohort samples.
MIN_FAMILY_SIZE = 3
MAX_COHORT_HET = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holds(predicate: Column) -> Column:
    """True when the predicate is true; false when it is false or NULL."""
    return F.coalesce(predicate, F.lit(False))


def any_of(predicates: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, predicates)


def all_of(predicates: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, predicates)


def is_rare(max_pop_af: float = MAX_POP_AF, max_cohort_af: float = MAX_COHORT_AF) -> Column:
    """Rare record: both frequencies present and strictly below the cut-offs.

    A record with no population frequency is not rare, and 0.01 exactly is not rare.
    """
    return (F.col("max_pop_af") < F.lit(max_pop_af)) & (F.col("cohort_af") < F.lit(max_cohort_af))


def is_recessive() -> Column:
    """All affected members support a recessive model and no unaffected one is homozygous."""
    return (F.col("sup_rec") == F.col("tot_aff")) & (F.col("hom_unaff") == 0)


def is_denovo_supported(min_family: int = MIN_FAMILY_SIZE,
                        max_cohort_het: int = MAX_COHORT_HET) -> Column:
    """De novo in every affected member, in a family of at least ``min_family``."""
    return (
        (F.col("sup_dnm") == F.col("tot_aff"))
        & (F.col("het_unaff") == 0)
        & (F.col("n_all") >= min_family)
        & (F.col("cohort_het") <= max_cohort_het)
    )


def is_denovo_or_singleton(min_family: int = MIN_FAMILY_SIZE,
                           max_cohort_het: int = MAX_COHORT_HET) -> Column:
    """De novo, or heterozygous in the single affected member; no unaffected carrier."""
    return (
        ((F.col("sup_dnm") == F.col("tot_aff"))
         | ((F.col("het_aff") == F.col("tot_aff")) & (F.col("tot_aff") == 1)))
        & (F.col("het_unaff") == 0)
        & (F.col("hom_unaff") == 0)
        & (F.col("n_all") >= min_family)
        & (F.col("cohort_het") <= max_cohort_het)
    )


def is_dominant() -> Column:
    """Heterozygous in every affected member and in no unaffected one."""
    return (F.col("het_aff") == F.col("tot_aff")) & (F.col("het_unaff") == 0)


def pair_segregates() -> Column:
    """Every affected member carries the pair."""
    return F.col("num_aff") == F.col("tot_aff")


def score_at_least(columns: Sequence[str], cutoff: float) -> Column:
    """Any of the scores is present and at or above the cut-off."""
    return any_of(F.col(c) >= F.lit(cutoff) for c in columns)


def is_splice_hit(cutoff: float = SPLICE_CUTOFF) -> Column:
    """SpliceAI predicts a splice effect for the SNV or the indel model."""
    return score_at_least(("SpliceAI_SNP_SpliceAI_max", "SpliceAI_INDEL_SpliceAI_max"), cutoff)


def consequence_in(terms: Sequence[str]) -> Column:
    return F.col("consequence").isin(*terms)


def consequence_not_in(terms: Sequence[str]) -> Column:
    return ~F.col("consequence").isin(*terms)


def is_structural(types: Sequence[str] = SV_TYPES) -> Column:
    return F.col("var_type").isin(*types)


def in_gene_panel(genes: Sequence[str]) -> Column:
    return F.col("gene").isin(*genes)


def pedigree_contains(fragment: str) -> Column:
    """The pedigree id contains the fragment, ignoring ASCII letter case."""
    return ascii_lower(F.col("pid")).contains(fragment.lower())


def group_rules() -> list[Column]:
    """The seven variant-class rules of the group-specific analysis.

    Rules 2 and 5 accept any consequence; rule 3 leaves out mobile-element deletions.
    """
    return [
        consequence_in(REGULATORY) & (F.col("ReMM_score") >= 0.8),
        F.col("LinSight") >= 0.5,
        is_structural(GROUP_SV_TYPES),
        consequence_in(GROUP_SPLICE_SNP_CONTEXT) & (F.col("SpliceAI_SNP_SpliceAI_max") >= 0.5),
        F.col("SpliceAI_INDEL_SpliceAI_max") >= 0.5,
        (F.col("consequence") == "missense_variant") & (F.col("CADD_PhredScore") >= 20),
        consequence_in(LOSS_OF_FUNCTION),
    ]


def passes_group_rules(rules: Sequence[Column] | None = None) -> Column:
    return any_of(rules if rules is not None else group_rules())
