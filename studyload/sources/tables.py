"""Input tables of an upload area.

An upload area holds six Parquet tables: ``meta_files`` (one row per
metadata or case-list file with its whole text), ``data_lines`` (one row per
physical line of every non-MAF data file), ``mutation_calls`` (one row per
MAF record), ``change_set_log`` (append-only status log), and the lookups
``gene_catalog`` and ``reference_genomes``. It may have an annex: more metadata
files and lines in ``annex_files`` and ``annex_lines``. Each is read lazily so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

TABLES = ("meta_files", "data_lines", "mutation_calls", "change_set_log",
          "gene_catalog", "reference_genomes")


@dataclass
class StudyInputs:
    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    @property
    def meta_files(self) -> DataFrame:
        return self.table("meta_files")

    @property
    def data_lines(self) -> DataFrame:
        return self.table("data_lines")

    @property
    def mutation_calls(self) -> DataFrame:
        return self.table("mutation_calls")

    @property
    def change_set_log(self) -> DataFrame:
        return self.table("change_set_log")

    @property
    def gene_catalog(self) -> DataFrame:
        return self.table("gene_catalog")

    @property
    def reference_genomes(self) -> DataFrame:
        return self.table("reference_genomes")

    def with_annex(self) -> StudyInputs:
        """The same area with the files of its annex, if it has one, among the others."""
        try:
            files = self.table("annex_files")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self
        return StudyInputs(self.spark, self.root, {
            **self._cache, "meta_files": self.meta_files.unionByName(files),
            "data_lines": self.data_lines.unionByName(self.table("annex_lines"))})

    def scoped(self, change_sets: list[str]) -> StudyInputs:
        """The same area with the metadata of some change sets only, so that only their files are routed."""
        meta = self.meta_files.where(F.col("change_set_id").isin(*change_sets))
        return StudyInputs(self.spark, self.root, {**self._cache, "meta_files": meta})
