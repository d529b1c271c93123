"""kinvar: rare-disease cohort loading and variant prioritisation on Spark.

A cohort arrives as a manifest of pedigrees plus five tab-separated files per
pedigree (PED, GADO ranking, gene annotation, annotated variants and
compound-heterozygote pairs), landed as one Parquet table per file kind with one
row per file line.  kinvar turns those lines into typed tables in three layouts
(wide, split, normalized), selects candidate variants by rarity, inheritance
model, predicted effect and gene panel, and exports ranked TSV reports.

Everything runs as DataFrame and Spark SQL operations:

* ``kinvar.functions`` - Column expressions: text conversion, keys, predicates.
* ``kinvar.sources``   - reading line tables, TSV files and stored layouts.
* ``kinvar.operators`` - reusable DataFrame transformations (dedup, unpivot, pairs).
* ``kinvar.plans``     - table builders, loaders, analyses, checks and reports.
* ``kinvar.streaming`` - incremental ingest of manifest lines as a stream.
* ``kinvar.jobs``      - runnable entry points taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
