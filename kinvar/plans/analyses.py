"""Candidate-variant analyses over a wide-layout cohort.

Every analysis is a preset of three generic shapes:

* :func:`select_single` - rare records joined to their family (``n_all``) and
  gene phenotype row (``gado_perc``), filtered, projected, deduplicated and
  ranked best gene first within each pedigree.
* pair selection - rare pairs by member flags (see ``kinvar.operators.pairs``).
* :func:`annotate_pairs` - one row per pair member with the member's annotation.

Record-level predicates reference only record columns, so Catalyst pushes them
below the joins; only the tests on ``n_all`` wait for the family join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar.functions import predicates as P
from kinvar.operators.pairs import PAIR_COLUMNS, annotate_members, flag_pair_members, one_row_per_pair
from kinvar.plans import tables
from kinvar.sources.cohort import Cohort
from kinvar.sources.lines import LineTables

HEAD = ("pid", "gene", "gado_perc")
FREQ = ("max_pop_af", "cohort_af", "cohort_het", "cohort_hom")
SPLICE = ("SpliceAI_SNP_SpliceAI_max", "SpliceAI_INDEL_SpliceAI_max")

# Report column lists.
SPLICE_RECESSIVE_COLUMNS = HEAD + ("chr", "start", "ref", "alt", "consequence", "aa_change") + FREQ + SPLICE + (
    "CADD_PhredScore", "hom_aff", "het_aff", "het_unaff", "tot_aff", "n_all")
SPLICE_DENOVO_COLUMNS = HEAD + ("chr", "start", "ref", "alt", "consequence", "aa_change") + FREQ + SPLICE + (
    "CADD_PhredScore", "sup_dnm", "het_aff", "het_unaff", "tot_aff", "n_all")
SV_RECESSIVE_COLUMNS = HEAD + ("chr", "start", "end", "ref", "alt", "consequence") + FREQ + (
    "hom_aff", "het_aff", "het_unaff", "tot_aff", "n_all")
SV_DENOVO_COLUMNS = HEAD + ("chr", "start", "end", "ref", "alt", "consequence") + FREQ + (
    "sup_dnm", "het_aff", "het_unaff", "tot_aff", "n_all")
PANEL_DENOVO_COLUMNS = HEAD + ("chr", "start", "ref", "alt", "consequence", "aa_change") + FREQ + SPLICE + (
    "CADD_PhredScore", "ReMM_score", "sup_dnm", "het_aff", "tot_aff", "n_all")
GROUP_COLUMNS = HEAD + ("chr", "start", "ref", "alt", "var_type", "consequence", "aa_change") + FREQ + SPLICE + (
    "CADD_PhredScore", "ReMM_score", "LinSight", "hom_aff", "tot_aff", "n_all")

_MEMBER_SITE = ("chr", "start", "end", "ref", "alt", "consequence", "aa_change")
SPLICE_PAIR_COLUMNS = HEAD + ("var_dbID",) + _MEMBER_SITE + SPLICE + ("CADD_PhredScore",) + FREQ + (
    "num_aff", "tot_aff", "n_all")
SV_PAIR_COLUMNS = HEAD + ("var_dbID",) + _MEMBER_SITE + ("CADD_PhredScore",) + FREQ + (
    "num_aff", "tot_aff", "n_all")
SV_BOTH_PAIR_COLUMNS = HEAD + ("var_dbID",) + _MEMBER_SITE + FREQ + ("num_aff", "tot_aff")

# Record classes used to select pairs, as member flags.
PAIR_CLASSES = {
    "splice_context": lambda: P.is_splice_hit() & P.consequence_in(P.SPLICE_CONTEXT),
    "coding_for_splice": lambda: P.consequence_in(P.CODING_FOR_SPLICE),
    "exonic_sv": lambda: P.is_structural() & (F.col("consequence") == "exonic_sv"),
    "regulatory_sv": lambda: P.is_structural() & P.consequence_in(P.REGULATORY),
    "coding_for_sv": lambda: P.consequence_in(P.CODING_FOR_SV),
}


class WideTables:
    """The wide-layout tables an analysis reads: vars, family, genes, genes_hpo, comphet, genos, samples.

    Tables are given as DataFrames or built on first use by ``loader``, so an
    analysis plans only the tables it reads.  ``vars`` may hold all 64 fields or
    the analysis projection; both work.
    """

    NAMES = ("vars", "family", "genes", "genes_hpo", "comphet", "genos", "samples")

    def __init__(self, loader=None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name in WideTables.NAMES:
            tables = self.__dict__["_tables"]
            if name not in tables:
                loader = self.__dict__["_loader"]
                if loader is None:
                    raise AttributeError(f"no {name} table")
                tables[name] = loader(name)
            return tables[name]
        raise AttributeError(name)

    @classmethod
    def from_lines(cls, lines: LineTables) -> "WideTables":
        """Build the tables lazily from the landed line tables."""
        cohort = Cohort(lines)
        builders = {
            "vars": tables.vars_wide_all,
            "family": tables.family,
            "genes": tables.genes,
            "genes_hpo": tables.genes_hpo,
            "comphet": tables.comphet,
            "genos": tables.genos,
            "samples": tables.samples,
        }
        return cls(loader=lambda name: builders[name](cohort))

    @classmethod
    def from_store(cls, spark: SparkSession, store: str) -> "WideTables":
        """Read the tables a wide load wrote under ``store``."""
        from kinvar.sources.store import read_table

        return cls(loader=lambda name: read_table(spark, store, name))

    def scoped(self, **replaced: DataFrame) -> "WideTables":
        """The same tables with some replaced; the others still load on first use."""
        return WideTables(loader=self.__getattr__, **replaced)


# ---------------------------------------------------------------- rare subsets

def rare_vars(records: DataFrame) -> DataFrame:
    """Rare records: population AF below 1% and cohort AF below 5%, both present (Q1)."""
    return records.where(P.is_rare())


def comphet_rare(pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """Pairs whose two members are both rare records (Q2)."""
    keys = rare.select(F.col("var_dbID").alias("_member"))
    return (
        pairs.join(keys.withColumnRenamed("_member", "v1"), "v1", "left_semi")
        .join(keys.withColumnRenamed("_member", "v2"), "v2", "left_semi")
        .select(*PAIR_COLUMNS)
    )


# ---------------------------------------------------------------- single variants

def with_family_and_phenotype(rare: DataFrame, family: DataFrame, genes_hpo: DataFrame) -> DataFrame:
    """Rare records with ``n_all`` and ``gado_perc``; records without a phenotype row drop out."""
    return (
        rare.join(family.select("pid", "n_all"), "pid")
        .join(genes_hpo.select("pid", "gene", "gado_perc"), ["pid", "gene"])
    )


def rank_order(*then: str) -> list[Column]:
    """Best gene first within each pedigree: pid ascending, gado_perc descending, NULL last."""
    return [F.col("pid").asc(), F.col("gado_perc").desc_nulls_last(), *[F.col(c).asc() for c in then]]


def ranked(df: DataFrame, *then: str) -> DataFrame:
    """The rows in report order (see :func:`rank_order`)."""
    return df.orderBy(*rank_order(*then))


def select_single(rare: DataFrame, family: DataFrame, genes_hpo: DataFrame, predicate: Column,
                  columns: Sequence[str], order: bool = True) -> DataFrame:
    """Filter rare records, project the report columns, remove duplicate rows, rank."""
    out = with_family_and_phenotype(rare, family, genes_hpo).where(predicate).select(*columns).distinct()
    return ranked(out) if order else out


def rare_vars_splice(t: WideTables, rare: DataFrame) -> DataFrame:
    """Recessive splice candidates outside regulatory consequences (Q3)."""
    pred = P.consequence_not_in(P.REGULATORY) & P.is_splice_hit() & P.is_recessive()
    return select_single(rare, t.family, t.genes_hpo, pred, SPLICE_RECESSIVE_COLUMNS)


def rare_vars_splice_dnm(t: WideTables, rare: DataFrame) -> DataFrame:
    """De novo splice candidates in at least trios, outside regulatory consequences (Q4)."""
    pred = P.consequence_not_in(P.REGULATORY) & P.is_splice_hit() & P.is_denovo_supported()
    return select_single(rare, t.family, t.genes_hpo, pred, SPLICE_DENOVO_COLUMNS)


def rare_exonic_sv(t: WideTables, rare: DataFrame) -> DataFrame:
    """Recessive exonic structural variants (Q9)."""
    pred = P.is_structural() & (F.col("consequence") == "exonic_sv") & P.is_recessive()
    return select_single(rare, t.family, t.genes_hpo, pred, SV_RECESSIVE_COLUMNS)


def rare_exonic_sv_dnm(t: WideTables, rare: DataFrame) -> DataFrame:
    """De novo or singleton-dominant exonic structural variants (Q10)."""
    pred = P.is_structural() & (F.col("consequence") == "exonic_sv") & P.is_denovo_or_singleton()
    return select_single(rare, t.family, t.genes_hpo, pred, SV_DENOVO_COLUMNS)


def rare_vars_reg_sv(t: WideTables, rare: DataFrame) -> DataFrame:
    """Recessive structural variants in regulatory elements (Q16)."""
    pred = P.is_structural() & P.consequence_in(P.REGULATORY) & P.is_recessive()
    return select_single(rare, t.family, t.genes_hpo, pred, SV_RECESSIVE_COLUMNS)


def rare_vars_reg_sv_dnm(t: WideTables, rare: DataFrame) -> DataFrame:
    """De novo structural variants in regulatory elements, in at least trios (Q17)."""
    pred = P.is_structural() & P.consequence_in(P.REGULATORY) & P.is_denovo_supported()
    return select_single(rare, t.family, t.genes_hpo, pred, SV_DENOVO_COLUMNS)


def dnm_ddd_genes(t: WideTables, rare: DataFrame, panel: Sequence[str] = P.DDD_PANEL) -> DataFrame:
    """De novo or singleton-dominant candidates in a gene panel (Q21)."""
    pred = P.in_gene_panel(panel) & P.is_denovo_or_singleton()
    return select_single(rare, t.family, t.genes_hpo, pred, PANEL_DENOVO_COLUMNS)


def group_rules_all_pedigrees(t: WideTables, rare: DataFrame,
                              rules: Sequence[Column] | None = None) -> DataFrame:
    """Dominant candidates passing any variant-class rule, in every pedigree and gene; unsorted."""
    pred = P.is_dominant() & P.passes_group_rules(rules)
    return select_single(rare, t.family, t.genes_hpo, pred, GROUP_COLUMNS, order=False)


def group_specific_variants(t: WideTables, rare: DataFrame, gene: str = "VHL",
                            pedigree_fragment: str = "VHL",
                            rules: Sequence[Column] | None = None) -> DataFrame:
    """Dominant candidates in one gene for pedigrees whose id contains a fragment (Q22); unsorted."""
    pred = (
        P.pedigree_contains(pedigree_fragment) & (F.col("gene") == gene)
        & P.is_dominant() & P.passes_group_rules(rules)
    )
    return select_single(rare, t.family, t.genes_hpo, pred, GROUP_COLUMNS, order=False)


# ---------------------------------------------------------------- pairs

# Member columns any pair annotation shows.
MEMBER_COLUMNS = _MEMBER_SITE + SPLICE + ("CADD_PhredScore",) + FREQ


class PairSelection:
    """Rare pairs with per-pair class flags, built once and filtered per analysis.

    ``pairs`` are joined once to ``rare`` by member key (see
    :func:`kinvar.operators.pairs.flag_pair_members`); the member rows also carry
    the columns the annotations show.  Every selected pair has both members rare,
    so annotating from the rare records equals annotating from all records.
    """

    def __init__(self, pairs: DataFrame | None, rare: DataFrame | None, members: DataFrame | None = None):
        if members is None:
            classes = {name: make() for name, make in PAIR_CLASSES.items()}
            members = flag_pair_members(pairs, rare, classes, MEMBER_COLUMNS)
        self.members = members

    @classmethod
    def from_members(cls, members: DataFrame) -> "PairSelection":
        """A selection over already flagged member rows (for instance a stored copy)."""
        return cls(None, None, members)

    def _member_rows(self, condition: Column) -> DataFrame:
        return self.members.where(condition)

    def _pairs(self, condition: Column) -> DataFrame:
        return one_row_per_pair(self._member_rows(condition))

    def comphet_rare(self) -> DataFrame:
        return one_row_per_pair(self.members)

    @staticmethod
    def splice() -> Column:
        return P.holds(P.pair_segregates()) & F.col("any_splice_context")

    @staticmethod
    def splice_coding() -> Column:
        return PairSelection.splice() & F.col("any_coding_for_splice")

    @staticmethod
    def both_splice() -> Column:
        return P.holds(P.pair_segregates()) & F.col("all_splice_context")

    @staticmethod
    def exonic_sv() -> Column:
        return P.holds(P.pair_segregates()) & F.col("any_exonic_sv")

    @staticmethod
    def exonic_sv_coding() -> Column:
        return PairSelection.exonic_sv() & F.col("any_coding_for_sv")

    @staticmethod
    def both_exonic_sv() -> Column:
        return P.holds(P.pair_segregates()) & F.col("all_exonic_sv")

    @staticmethod
    def reg_sv() -> Column:
        return P.holds(P.pair_segregates()) & F.col("any_regulatory_sv")

    @staticmethod
    def reg_sv_coding() -> Column:
        return PairSelection.reg_sv() & F.col("any_coding_for_sv")

    def comphet_splice(self) -> DataFrame:
        """Segregating pairs with at least one splice-context member (Q5)."""
        return self._pairs(self.splice())

    def comphet_splice_coding(self) -> DataFrame:
        """Splice pairs with a coding member (Q6)."""
        return self._pairs(self.splice_coding())

    def comphet_2splice(self) -> DataFrame:
        """Segregating pairs whose both members are splice-context variants (Q8)."""
        return self._pairs(self.both_splice())

    def comphet_exonic_sv(self) -> DataFrame:
        """Segregating pairs with at least one exonic SV member (Q11)."""
        return self._pairs(self.exonic_sv())

    def comphet_exonic_sv_coding(self) -> DataFrame:
        """Exonic SV pairs with a coding or splice-site member (Q12)."""
        return self._pairs(self.exonic_sv_coding())

    def comphet_2exonic_sv(self) -> DataFrame:
        """Segregating pairs whose both members are exonic SVs (Q14)."""
        return self._pairs(self.both_exonic_sv())

    def comphet_reg_sv(self) -> DataFrame:
        """Segregating pairs with at least one regulatory SV member (Q18)."""
        return self._pairs(self.reg_sv())

    def comphet_reg_sv_coding(self) -> DataFrame:
        """Regulatory SV pairs with a coding or splice-site member (Q19)."""
        return self._pairs(self.reg_sv_coding())

    def annotated(self, condition: Column, t: "WideTables", columns: Sequence[str],
                  with_family: bool = True) -> DataFrame:
        """Member rows of the pairs passing ``condition``, with family size and gene score, ranked."""
        out = self._member_rows(condition)
        if with_family:
            out = out.join(t.family.select("pid", "n_all"), "pid")
        out = out.join(t.genes_hpo.select("pid", "gene", "gado_perc"), ["pid", "gene"])
        return ranked(out.select(*columns), "var_dbID")


def annotate_pairs(pairs: DataFrame, t: WideTables, columns: Sequence[str],
                   with_family: bool = True) -> DataFrame:
    """One row per pair and member record (all records, not only rare), ranked.

    Pair columns (pid, gene, var_dbID, num_aff, tot_aff) are the pair's; site and
    score columns are the member's.  Members stay adjacent: the order ends with
    the pair id.
    """
    member_cols = [c for c in columns if c not in ("pid", "gene", "gado_perc", "var_dbID", "num_aff",
                                                   "tot_aff", "n_all")]
    out = annotate_members(pairs, t.vars, member_cols)
    if with_family:
        out = out.join(t.family.select("pid", "n_all"), "pid")
    out = out.join(t.genes_hpo.select("pid", "gene", "gado_perc"), ["pid", "gene"])
    return ranked(out.select(*columns), "var_dbID")


def comphet_splice_coding_anno(t: WideTables, sel: PairSelection) -> DataFrame:
    """Members of splice-plus-coding pairs with site, consequence, scores and frequencies (Q7)."""
    return sel.annotated(sel.splice_coding(), t, SPLICE_PAIR_COLUMNS)


def comphet_exonic_sv_coding_anno(t: WideTables, sel: PairSelection) -> DataFrame:
    """Members of exonic-SV-plus-coding pairs (Q13)."""
    return sel.annotated(sel.exonic_sv_coding(), t, SV_PAIR_COLUMNS)


def comphet_2exonic_sv_anno(t: WideTables, sel: PairSelection) -> DataFrame:
    """Members of two-exonic-SV pairs, without family size (Q15)."""
    return sel.annotated(sel.both_exonic_sv(), t, SV_BOTH_PAIR_COLUMNS, with_family=False)


def comphet_reg_sv_coding_anno(t: WideTables, sel: PairSelection) -> DataFrame:
    """Members of regulatory-SV-plus-coding pairs (Q20)."""
    return sel.annotated(sel.reg_sv_coding(), t, SV_PAIR_COLUMNS)


# ---------------------------------------------------------------- review

def report_genotypes(t: WideTables, candidates: DataFrame) -> DataFrame:
    """Every stored sample genotype behind each candidate row, with the sample's affected status.

    The site key is rebuilt from the candidate's ``chr``, ``start``, ``ref`` and
    ``alt``; a sample without a PED row gets a NULL ``affected``.
    """
    cand = candidates.select(
        "pid", "gene", "chr", "start", "ref", "alt",
        F.concat_ws("_", "chr", F.col("start").cast("string"), "ref", "alt").alias("var_uniqueID"),
    )
    genos = t.genos.select("var_uniqueID", "sampleID", "pid", "GT", "GQ")
    status = t.samples.select("pid", F.col("sample_id").alias("sampleID"), "affected")
    return (
        cand.join(genos, ["var_uniqueID", "pid"])
        .join(status, ["pid", "sampleID"], "left")
        .select("pid", "gene", "chr", "start", "ref", "alt", "sampleID", "affected", "GT", "GQ")
    )


def lookup_pedigree_gene(records: DataFrame, pid: str, gene: str) -> DataFrame:
    """All records of one pedigree in one gene (exact text); pushed down to a clustered store."""
    return records.where((F.col("pid") == pid) & (F.col("gene") == gene))


def comphet_phase_check(pairs: DataFrame, samples: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Whether each pair's two members are inherited in trans, per affected child with both parents.

    For every pair (distinct members) and every affected sample (PED status 2) of the pair's
    pedigree whose father and mother are named in its PED row, ``genotypes`` (``var_dbID``,
    ``sampleID``, ``GT``) gives those of child, father and mother for both members.
    ``in_trans`` is true when the child carries both members and each parent exactly one,
    not the same one; NULL when any of the six genotypes is missing or not called.  One explode,
    one genotype join and one aggregation per (pair, child).
    """
    members = pairs.where(F.col("v1") != F.col("v2")).select("var_dbID", "pid", "gene", "v1", "v2")
    children = samples.where(
        (F.col("affected") == 2) & (F.col("father_id") != "0") & (F.col("mother_id") != "0")
    ).select("pid", F.col("sample_id").alias("child"), "father_id", "mother_id")
    slots = members.join(children, "pid").select(
        "var_dbID", "pid", "gene", "child",
        F.inline(F.array(*[
            F.struct(F.lit(f"{who}{m}").alias("slot"), F.col(person).alias("sampleID"), F.col(f"v{m}").alias("member"))
            for who, person in (("c", "child"), ("f", "father_id"), ("m", "mother_id"))
            for m in (1, 2)
        ])),
    )
    gts = slots.join(genotypes.withColumnRenamed("var_dbID", "member"), ["member", "sampleID"], "left")
    per_child = gts.groupBy("var_dbID", "pid", "gene", "child").agg(*[
        F.max(F.when((F.col("slot") == s) & (F.col("GT") >= 0), F.col("GT"))).alias(f"gt_{s}")
        for s in ("c1", "c2", "f1", "f2", "m1", "m2")
    ])
    carries = {s: F.col(f"gt_{s}") >= 1 for s in ("f1", "f2", "m1", "m2")}
    read = F.lit(True)
    for slot in ("c1", "c2", "f1", "f2", "m1", "m2"):
        read = read & F.col(f"gt_{slot}").isNotNull()
    in_trans = F.when(read, (F.col("gt_c1") >= 1) & (F.col("gt_c2") >= 1) & (
        (carries["f1"] & ~carries["f2"] & carries["m2"] & ~carries["m1"])
        | (carries["f2"] & ~carries["f1"] & carries["m1"] & ~carries["m2"])
    ))
    return per_child.select(
        "var_dbID", "pid", "gene", F.col("child").alias("sample_id"),
        F.col("gt_c1").alias("child_gt1"), F.col("gt_c2").alias("child_gt2"),
        F.col("gt_f1").alias("father_gt1"), F.col("gt_f2").alias("father_gt2"),
        F.col("gt_m1").alias("mother_gt1"), F.col("gt_m2").alias("mother_gt2"),
        in_trans.alias("in_trans"),
    )
