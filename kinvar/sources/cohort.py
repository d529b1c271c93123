"""Tagging file lines with the manifest line that names their file.

Each file kind is one scan over all pedigrees' lines, joined to the valid
manifest lines on the file path.  The manifest side is small next to the lines,
and adaptive execution turns the join into a broadcast once it has measured that
side; beyond the broadcast threshold it stays a sort-merge join on the path.  A
file named by two manifest lines yields its lines twice, once per manifest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.operators.dedup import first_wins
from kinvar.sources.lines import LineTables, complete_lines, data_lines
from kinvar.sources.manifest import manifest_files, valid_manifest


class Cohort:
    """The valid manifest lines of a set of line tables, and their files' lines."""

    def __init__(self, lines: LineTables):
        self.lines = lines
        self.manifest = valid_manifest(lines.manifest)

    def first_lines(self) -> "Cohort":
        """The same files under the first valid manifest line of each pedigree alone."""
        first = Cohort(self.lines)
        first.manifest = first_wins(self.manifest, ["pid"], ["manifest_line"])
        return first

    def files(self, kind: str, pid_as: str = "pid", extra: tuple[str, ...] = ()) -> DataFrame:
        """``manifest_line``, ``pid``, ``tot_aff``, ``source_file`` for one file kind.

        ``pid_as`` renames the manifest pedigree (PED lines carry their own ``pid``);
        ``extra`` adds other manifest columns, such as another file of the same line.
        """
        files = manifest_files(self.manifest, kind, extra)
        return files.withColumnRenamed("pid", pid_as) if pid_as != "pid" else files

    def tagged(self, kind: str, complete: bool = True, pid_as: str = "pid",
               extra: tuple[str, ...] = ()) -> DataFrame:
        """The lines of each valid manifest line's file of ``kind``.

        ``complete`` keeps only lines with every field present (the lines a load
        stores); otherwise all non-comment lines are kept.
        """
        table = self.lines.of_kind(kind)
        lines = complete_lines(table, kind) if complete else data_lines(table, kind)
        return lines.join(self.files(kind, pid_as, extra), "source_file")


def scan_cohort(lines: LineTables) -> DataFrame:
    """Complete variant lines tagged with the pedigree and affected count naming their file."""
    return Cohort(lines).tagged("vars").select(
        "manifest_line", "pid", "tot_aff", "source_file", "line_no", "rec_id",
    )
