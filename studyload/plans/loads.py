"""Typed staging loads, one per route family.

Every load reads the routed manifest rows of its target, the lines of the
files they name, and returns long, typed rows. Each row carries the lineage
of its manifest row (``change_set_id``, ``cancer_study_identifier``,
``genetic_alteration_type``, ``datatype``, ``stable_id``) and the
``file_path`` it came from; the public query functions select the documented
columns. Cells that do not fit their type are reported by ``rejects_*``
functions over the same parsed lines, so quarantine and load agree.

Matrix files are melted with :func:`studyload.operators.melt.melt`, record
files are bound by header name with :func:`studyload.operators.records.bind_records`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyload.functions.columns import (CLINICAL_MISSING, bad_decimal, bad_int, strip_ws,
                                         to_decimal, to_int)
from studyload.operators.genes import bounded_broadcast
from studyload.operators.melt import cell_of, melt
from studyload.operators.records import bind_records, header_collision, typed, typed_columns
from studyload.operators.routing import route
from studyload.sources.lines import body_lines, by_path, clean_lines, files_of, first_lines
from studyload.sources.meta import build_manifest
from studyload.session import checkpoint_root
from studyload.sources.tables import StudyInputs

LINEAGE = ["change_set_id", "cancer_study_identifier", "genetic_alteration_type", "datatype",
           "stable_id", "file_path"]
ROUTE_COLUMNS = ["meta_path", "change_set_id", "cancer_study_identifier", "genetic_alteration_type",
                 "datatype", "stable_id", "data_path"]
REJECT_COLUMNS = ["file_path", "line_no", "column", "value", "rule"]

# Staging columns of the record-file tables, with their Spark types.
TIMELINE_COLUMNS = {"patient_id": "string", "start_date": "bigint", "stop_date": "bigint",
                    "event_type": "string", "sample_id": "string", "style_shape": "string",
                    "style_color": "string"}
SEGMENT_COLUMNS = {"id": "string", "chrom": "string", "loc_start": "bigint", "loc_end": "bigint",
                   "num_mark": "int", "seg_mean": "float"}
GISTIC_COLUMNS = {"chromosome": "string", "peak_start": "bigint", "peak_end": "bigint",
                  "genes_in_region": "string", "amp": "float", "q_value": "double"}
MUTSIG_COLUMNS = {"rank": "bigint", "gene": "string", "n": "bigint", "n_total": "bigint",
                  "p": "double", "q": "double"}
DISCRETE_LONG_COLUMNS = {"hugo_symbol": "string", "entrez_gene_id": "int", "sample_id": "string",
                         "value": "string"}
SV_COLUMNS = {
    "sample_id": "string", "sv_status": "string", "site1_hugo_symbol": "string",
    "site1_entrez_gene_id": "int", "site1_chromosome": "string", "site1_position": "bigint",
    "site2_hugo_symbol": "string", "site2_entrez_gene_id": "int", "site2_chromosome": "string",
    "site2_position": "bigint", "site2_effect_on_frame": "string", "ncbi_build": "string",
    "class": "string", "tumor_split_read_count": "bigint", "tumor_paired_end_read_count": "bigint",
    "event_info": "string", "dna_support": "string", "rna_support": "string",
    "sv_length": "bigint", "comments": "string",
}
SV_REQUIRED = ("sample_id", "sv_status", "ncbi_build")
# Staging columns of records that an annex brings.
DRIVER_ANNOTATION_COLUMNS = {"hugo_symbol": "string", "entrez_gene_id": "int", "sample_id": "string",
                             "cbp_driver": "string", "cbp_driver_annotation": "string",
                             "cbp_driver_tiers": "string", "cbp_driver_tiers_annotation": "string"}
RESOURCE_COLUMNS = {
    "definition": {"resource_id": "string", "display_name": "string", "resource_type": "string",
                   "description": "string", "open_by_default": "smallint", "priority": "int"},
    "study": {"resource_id": "string", "url": "string"},
    "patient": {"patient_id": "string", "resource_id": "string", "url": "string"},
    "sample": {"patient_id": "string", "sample_id": "string", "resource_id": "string", "url": "string"},
}
RESOURCE_REQUIRED = {"definition": ("resource_id", "display_name", "resource_type"),
                     "study": ("resource_id",), "patient": ("patient_id", "resource_id"),
                     "sample": ("patient_id", "sample_id", "resource_id")}

MAF_INT_COLUMNS = {"entrez_gene_id": "int", "start_position": "bigint", "end_position": "bigint",
                   "t_alt_count": "int", "t_ref_count": "int", "n_alt_count": "int", "n_ref_count": "int"}
MAF_TEXT_COLUMNS = ["hugo_symbol", "center", "ncbi_build", "chromosome", "strand",
                    "variant_classification", "variant_type", "reference_allele", "tumor_seq_allele1",
                    "tumor_seq_allele2", "dbsnp_rs", "tumor_sample_barcode", "matched_norm_sample_barcode",
                    "mutation_status", "validation_status", "sequencer", "hgvsp_short"]
MAF_REQUIRED = ("hugo_symbol", "ncbi_build", "chromosome", "variant_classification", "reference_allele",
                "tumor_seq_allele2", "tumor_sample_barcode", "hgvsp_short")
MAF_COLUMNS = ["hugo_symbol", "entrez_gene_id", "center", "ncbi_build", "chromosome", "start_position",
               "end_position", "strand", "variant_classification", "variant_type", "reference_allele",
               "tumor_seq_allele1", "tumor_seq_allele2", "dbsnp_rs", "tumor_sample_barcode",
               "matched_norm_sample_barcode", "mutation_status", "validation_status", "sequencer",
               "hgvsp_short", "t_alt_count", "t_ref_count", "n_alt_count", "n_ref_count"]

GENE_ID_NAMES = ("Hugo_Symbol", "Entrez_Gene_Id")
CLINICAL_ID_NAMES = ("PATIENT_ID", "SAMPLE_ID")


# Most routed files whose manifest rows are sent to every task, so that lines and records
# need not be dealt by file to meet them: a single file may hold most of them.
ROUTES_BROADCAST_LIMIT = 200_000


class Staging:
    """Lazy staging plans over one upload area."""

    def __init__(self, inputs: StudyInputs, study_depth: int = 3, extra_routes=None,
                 work_dir: str | None = None, header_renames: dict[str, dict[str, str]] | None = None):
        """``work_dir``: when given (a new folder), body lines of every routed file are split
        into cells once and written there, partitioned by target, and every
        load reads its own partition; for jobs that run many loads."""
        self.inputs = inputs
        self.study_depth = study_depth
        self.extra_routes = extra_routes
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        # Per target, header names to rename before lower-casing (record files).
        self.header_renames = header_renames or {}

    @cached_property
    def manifest(self) -> DataFrame:
        """The manifest, checkpointed once: every load plan then starts from a
        small materialised table instead of repeating the parsing expressions."""
        checkpoint_root(self.inputs.spark)
        return build_manifest(self.inputs.meta_files, self.study_depth).checkpoint(eager=True)

    @cached_property
    def routes(self) -> DataFrame:
        return bounded_broadcast(route(self.manifest, self.extra_routes), ROUTES_BROADCAST_LIMIT)

    @cached_property
    def lines(self) -> DataFrame:
        return clean_lines(self.inputs.data_lines)

    def routed(self, target: str, datatypes=None) -> DataFrame:
        r = self.routes.where(F.col("target") == target)
        if datatypes is not None:
            r = r.where(F.col("datatype").isin(*datatypes))
        return r.select(*ROUTE_COLUMNS)

    def body(self, target: str, datatypes=None) -> DataFrame:
        if self.work_dir is None:
            return body_lines(self.lines, self.routed(target, datatypes))
        b = self.bodies.where(F.col("target") == target)
        if datatypes is not None:
            b = b.where(F.col("datatype").isin(*datatypes))
        return b.drop("target")

    @cached_property
    def bodies(self) -> DataFrame:
        """Body lines of all routed files, split once and stored by target."""
        path = f"{self.work_dir}/body_lines"
        split = body_lines(self.lines, self.routes.select(*ROUTE_COLUMNS, "target"))
        split.write.partitionBy("target").parquet(path)
        return self.inputs.spark.read.schema(split.schema).parquet(path)

    # ----------------------------------------------------------------- cancer types
    def cancer_types(self) -> DataFrame:
        r = self.routed("cancer_type")
        ln = files_of(self.lines, r).where(~F.col("text").startswith("#") & (F.col("text") != ""))
        ln = ln.join(by_path(r), "file_path")
        cells = F.split("text", "\t", -1)
        names = ["type_of_cancer", "name", "dedicated_color", "short_name", "parent_type_of_cancer"]
        return ln.select("meta_path", "line_no",
                         *[F.coalesce(F.get(cells, i), F.lit("")).alias(n) for i, n in enumerate(names)],
                         *LINEAGE)

    # ----------------------------------------------------------------- clinical definitions
    def _definition_lines(self, target: str) -> DataFrame:
        return self._definition_lines_of((target,))

    def _definition_lines_of(self, targets) -> DataFrame:
        """First five lines of the files routed to any of ``targets``, cleaned and split, with checks."""
        r = self.routes.where(F.col("target").isin(*targets)).select(*ROUTE_COLUMNS)
        fl = first_lines(self.lines, r)
        fl = fl.join(by_path(r), "file_path")
        m = F.col("first_lines")
        cleaned = [strip_ws(F.regexp_replace(m.getItem(i), "^#+", "")) for i in range(1, 5)]
        cleaned.append(strip_ws(m.getItem(5)))
        split = [F.split(c, "\t", -1) for c in cleaned]
        present = F.lit(True)
        for c in cleaned:
            present = present & c.isNotNull() & (c != "")
        widths = [F.size(s) for s in split]
        equal = F.lit(True)
        for w in widths[1:]:
            equal = equal & (w == widths[0])
        return fl.select(
            *ROUTE_COLUMNS, "file_path",
            *[s.alias(f"l{i + 1}") for i, s in enumerate(split)],
            present.alias("complete"), equal.alias("equal_width"),
            F.concat_ws(",", *[w.cast("string") for w in widths]).alias("widths"))

    def _definitions(self, target: str) -> DataFrame:
        d = self._definition_lines(target).where("complete AND equal_width")
        entries = F.transform(F.col("l5"), lambda name, i: F.struct(
            name.alias("attribute"), F.get(F.col("l1"), i).alias("name"),
            F.get(F.col("l2"), i).alias("description"), F.get(F.col("l3"), i).alias("type"),
            F.get(F.col("l4"), i).alias("priority_text")))
        kept = F.filter(entries, lambda e: ~e["attribute"].isin(*CLINICAL_ID_NAMES))
        out = d.select(*ROUTE_COLUMNS, "file_path", F.inline(kept))
        return out.select("meta_path", "attribute", "name", "description", "type",
                          to_int("priority_text", "bigint").alias("priority"), "priority_text", *LINEAGE)

    def patient_attribute_definitions(self) -> DataFrame:
        return self._definitions("clinical_patient_attributes")

    def sample_attribute_definitions(self) -> DataFrame:
        return self._definitions("clinical_sample_attributes")

    # ----------------------------------------------------------------- clinical values
    def _values(self, target: str, with_sample: bool) -> DataFrame:
        b = self.body(target).where(F.array_contains("header", "PATIENT_ID"))
        b = b.withColumn("patient_id", cell_of("PATIENT_ID"))
        if with_sample:
            b = b.withColumn("sample_id", F.coalesce(cell_of("SAMPLE_ID"), F.lit("")))
        m = melt(b, bound="header", skip_names=CLINICAL_ID_NAMES, drop_cells=CLINICAL_MISSING)
        ids = ["patient_id", "sample_id"] if with_sample else ["patient_id"]
        return m.select("meta_path", "line_no", *ids, F.col("name").alias("attribute"),
                        F.col("cell").alias("value"), *LINEAGE)

    def patient_attribute_values(self) -> DataFrame:
        return self._values("clinical_patient_attributes_values", False)

    def sample_attribute_values(self) -> DataFrame:
        return self._values("clinical_sample_attributes_values", True)

    # ----------------------------------------------------------------- gene matrices
    def _gene_matrix_cells(self, target: str, datatypes=None) -> DataFrame:
        """Melted gene-by-sample cells ('NA' dropped), with the raw Entrez text."""
        b = self.body(target, datatypes).where(F.array_contains("header", "Hugo_Symbol"))
        b = b.withColumn("hugo_symbol", cell_of("Hugo_Symbol")).withColumn("entrez_text", cell_of("Entrez_Gene_Id"))
        return melt(b, bound="header", skip_names=GENE_ID_NAMES, drop_cells=("NA",))

    def _gene_matrix(self, target: str, datatypes=None, value_type: str = "float") -> DataFrame:
        m = self._gene_matrix_cells(target, datatypes)
        return m.select("meta_path", "line_no", "position", "hugo_symbol",
                        to_int("entrez_text", "int").alias("entrez_gene_id"),
                        F.col("name").alias("sample_id"), to_decimal("cell", value_type).alias("value"),
                        *LINEAGE)

    def mrna_expression(self) -> DataFrame:
        return self._gene_matrix("mrna_expression")

    def cna_continuous(self) -> DataFrame:
        return self._gene_matrix("copy_number_alteration_continuous")

    def cna_discrete(self) -> DataFrame:
        wide = self._gene_matrix_cells("copy_number_alteration_discrete", ["DISCRETE"]).select(
            "meta_path", "line_no", "position", "hugo_symbol",
            to_int("entrez_text", "int").alias("entrez_gene_id"), F.col("name").alias("sample_id"),
            F.col("cell").alias("value_text"), *LINEAGE)
        long_ = self._discrete_long().where(~F.col("ragged")).select(
            "meta_path", "line_no", F.lit(0).cast("int").alias("position"),
            F.col("raw_hugo_symbol").alias("hugo_symbol"),
            to_int("raw_entrez_gene_id", "int").alias("entrez_gene_id"),
            F.col("raw_sample_id").alias("sample_id"), F.col("raw_value").alias("value_text"), *LINEAGE)
        both = wide.unionByName(long_)
        v = to_int("value_text", "int")
        return (both.where(v.between(-2, 2))
                .select("meta_path", "line_no", "position", "hugo_symbol", "entrez_gene_id", "sample_id",
                        v.cast("tinyint").alias("value"), *LINEAGE))

    def _discrete_long(self) -> DataFrame:
        b = self.body("copy_number_alteration_discrete", ["DISCRETE_LONG"])
        return bind_records(b, DISCRETE_LONG_COLUMNS, other=False)

    # ----------------------------------------------------------------- first-column matrices
    def _first_column_cells(self, target: str, drop_cells=()) -> DataFrame:
        b = self.body(target).withColumn("row_id", F.get(F.col("cells"), 0))
        return melt(b, bound="row", skip_first=True, drop_cells=drop_cells)

    def protein_levels(self) -> DataFrame:
        m = self._first_column_cells("protein_level", ("NA",))
        return m.select("meta_path", "line_no", "position", F.col("row_id").alias("composite_element_ref"),
                        F.col("name").alias("sample_id"), to_decimal("cell", "float").alias("value"), *LINEAGE)

    def geneset_scores(self) -> DataFrame:
        m = self._first_column_cells("geneset")
        return m.select("meta_path", "line_no", "position", F.col("row_id").alias("geneset_id"),
                        F.col("name").alias("sample_id"), to_decimal("cell", "float").alias("value"), *LINEAGE)

    def generic_assay(self) -> DataFrame:
        m = self._first_column_cells("generic_assay", ("NA",))
        return m.select("meta_path", "line_no", "position", F.col("row_id").alias("entity_stable_id"),
                        F.col("name").alias("attribute"), F.col("cell").alias("value"), *LINEAGE)

    def gene_panels(self) -> DataFrame:
        m = self._first_column_cells("gene_panel")
        return m.select("meta_path", "line_no", "position", F.col("row_id").alias("sample_id"),
                        F.col("name").alias("profile_id"), F.col("cell").alias("panel_id"), *LINEAGE)

    # ----------------------------------------------------------------- record files
    def _records(self, target: str, columns: dict, datatypes=None) -> DataFrame:
        return bind_records(self.body(target, datatypes), columns, renames=self.header_renames.get(target))

    def _record_rows(self, bound: DataFrame, columns: dict, required=()) -> DataFrame:
        ok = ~F.col("ragged")
        for r in required:
            ok = ok & F.col(f"raw_{r}").isNotNull() & (F.col(f"raw_{r}") != "")
        return bound.where(ok).select("meta_path", "line_no", *typed_columns(columns), "other", *LINEAGE)

    def timeline_events(self) -> DataFrame:
        return self._record_rows(self._records("clinical_timeline", TIMELINE_COLUMNS), TIMELINE_COLUMNS,
                                 ("patient_id",))

    def cna_segments(self) -> DataFrame:
        return self._record_rows(self._records("copy_number_alteration_segmented", SEGMENT_COLUMNS),
                                 SEGMENT_COLUMNS, ("id",))

    def gistic_peaks(self) -> DataFrame:
        return self._record_rows(self._records("gistic", GISTIC_COLUMNS), GISTIC_COLUMNS, ("chromosome",))

    def mutsig_genes(self) -> DataFrame:
        b = self._records("mutsig", MUTSIG_COLUMNS).where(header_collision(F.col("norm_header")).isNull())
        return self._record_rows(b, MUTSIG_COLUMNS, ("rank", "gene")).where(F.col("rank").isNotNull())

    def structural_variants(self) -> DataFrame:
        """Structural-variant records; header names that no column has go to ``other``."""
        return self._record_rows(self._records("structural_variant", SV_COLUMNS), SV_COLUMNS, SV_REQUIRED)

    def driver_annotations(self, target: str = "driver_annotations") -> DataFrame:
        """Driver annotation records of files routed to ``target``."""
        return self._record_rows(self._records(target, DRIVER_ANNOTATION_COLUMNS), DRIVER_ANNOTATION_COLUMNS,
                                 ("sample_id",))

    def resources(self, level: str, target: str | None = None) -> DataFrame:
        """Resource definitions or study, patient or sample links."""
        cols = RESOURCE_COLUMNS[level]
        return self._record_rows(self._records(target or f"resource_{level}", cols), cols,
                                 RESOURCE_REQUIRED[level])

    # ----------------------------------------------------------------- mutation records
    @cached_property
    def _maf_routed(self) -> DataFrame:
        r = self.routed("maf")
        calls = self.inputs.mutation_calls
        j = calls.join(by_path(r), "file_path")
        na = {c: F.when(F.col(c) == "NA", F.lit("")).otherwise(F.col(c)) for c in MAF_COLUMNS}
        return j.withColumns(na)

    def mutation_calls(self) -> DataFrame:
        j = self._maf_routed
        keep = F.lit(True)
        for c in MAF_REQUIRED:
            keep = keep & F.col(c).isNotNull()
        other = F.when(F.col("annotation_note").isNotNull(),
                       F.create_map(F.lit("annotation_note"), F.col("annotation_note"))
                       ).otherwise(F.create_map().cast("map<string,string>"))
        cols = []
        for c in MAF_COLUMNS:
            cols.append(to_int(c, MAF_INT_COLUMNS[c]).alias(c) if c in MAF_INT_COLUMNS else F.col(c))
        return j.where(keep).select("meta_path", "line_no", *cols, other.alias("other"), *LINEAGE)

    # ================================================================= rejected cells
    def rejects(self) -> DataFrame:
        """Cells that do not fit their staging type and ragged record lines, over every load.

        Each source is read once: every line (or melted cell) yields an array of
        findings, and only non-empty findings are exploded.
        """
        parts = [
            self._gene_matrix_rejects("mrna_expression", None),
            self._gene_matrix_rejects("copy_number_alteration_continuous", None),
            self._discrete_rejects(),
            self._first_column_rejects("protein_level", ("NA",)),
            self._first_column_rejects("geneset", ("NA",)),
            self._record_rejects(self._records("clinical_timeline", TIMELINE_COLUMNS), TIMELINE_COLUMNS,
                                 ("patient_id",)),
            self._record_rejects(self._records("copy_number_alteration_segmented", SEGMENT_COLUMNS),
                                 SEGMENT_COLUMNS, ("id",)),
            self._record_rejects(self._records("gistic", GISTIC_COLUMNS), GISTIC_COLUMNS, ("chromosome",)),
            self._record_rejects(self._records("mutsig", MUTSIG_COLUMNS).where(
                header_collision(F.col("norm_header")).isNull()), MUTSIG_COLUMNS, ("rank", "gene")),
            self._record_rejects(self._records("structural_variant", SV_COLUMNS), SV_COLUMNS, SV_REQUIRED),
            self._definition_rejects("clinical_patient_attributes"),
            self._definition_rejects("clinical_sample_attributes"),
            self._maf_rejects(),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # Several cells of one line may fail under the same column name (matrix
        # values); one row per key keeps the first failing cell's text.
        return (out.groupBy("file_path", "line_no", "column", "rule")
                .agg(F.min_by("value", "order").alias("value"))
                .select(*REJECT_COLUMNS))

    @staticmethod
    def _findings(df: DataFrame, checks: list) -> DataFrame:
        """Explode the checks that fire: each is (column, value, condition, rule[, order])."""
        structs = []
        for check in checks:
            column, value, cond, rule = check[:4]
            order = check[4] if len(check) > 4 else F.lit(0).cast("long")
            structs.append(F.struct(F.lit(column).alias("column"), value.cast("string").alias("value"),
                                    F.when(cond, F.lit(rule)).alias("rule"), order.cast("long").alias("order")))
        fired = F.filter(F.array(*structs), lambda f: f["rule"].isNotNull())
        return df.select("file_path", "line_no", F.inline(fired))

    def _gene_matrix_rejects(self, target, datatypes, value_checks: bool = True) -> DataFrame:
        b = (self.body(target, datatypes).where(F.array_contains("header", "Hugo_Symbol"))
             .withColumn("entrez_text", cell_of("Entrez_Gene_Id")))
        entrez = F.col("entrez_text")
        lines = self._findings(b, [("entrez_gene_id", entrez, bad_int(entrez) & (entrez != "NA"), "bad_number")])
        if not value_checks:
            return lines
        cells = self._gene_matrix_cells(target, datatypes)
        c = F.col("cell")
        return lines.unionByName(self._findings(cells, [("value", c, bad_decimal(c), "bad_number",
                                                         F.col("position"))]))

    def _discrete_rejects(self) -> DataFrame:
        lines = self._gene_matrix_rejects("copy_number_alteration_discrete", ["DISCRETE"], value_checks=False)
        cells = self._gene_matrix_cells("copy_number_alteration_discrete", ["DISCRETE"]).select(
            "file_path", "line_no", "position", F.col("cell").alias("value_text"))
        lg = self._discrete_long()
        long_records = self._record_rejects(lg, DISCRETE_LONG_COLUMNS, ())
        long_cells = lg.where(~F.col("ragged")).select(
            "file_path", "line_no", F.lit(0).alias("position"),
            F.coalesce(F.col("raw_value"), F.lit("")).alias("value_text"))
        v = F.col("value_text")
        n = to_int(v, "int")
        found = self._findings(cells.unionByName(long_cells), [
            ("value", F.lit(""), v == "", "missing_required", F.col("position")),
            ("value", v, (v != "") & ~v.rlike(r"^[+-]?[0-9]+$"), "bad_number", F.col("position")),
            ("value", v, v.rlike(r"^[+-]?[0-9]+$") & (n.isNull() | ~n.between(-2, 2)), "out_of_range",
             F.col("position")),
        ])
        return lines.unionByName(long_records).unionByName(found)

    def _first_column_rejects(self, target, drop_cells) -> DataFrame:
        m = self._first_column_cells(target, drop_cells)
        c = F.col("cell")
        return self._findings(m, [("value", c, bad_decimal(c) & (c != "NA"), "bad_number", F.col("position"))])

    def _record_rejects(self, bound: DataFrame, columns: dict, required) -> DataFrame:
        ragged = F.col("ragged")
        checks = [("", F.col("n_cells"), ragged, "ragged")]
        for r in required:
            raw = F.col(f"raw_{r}")
            checks.append((r, F.lit(""), ~ragged & (raw.isNull() | (raw == "")), "missing_required"))
        for name, t in columns.items():
            raw = F.col(f"raw_{name}")
            if t in ("tinyint", "smallint", "int", "bigint"):
                checks.append((name, raw, ~ragged & bad_int(raw, t), "bad_number"))
            elif t in ("float", "double"):
                checks.append((name, raw, ~ragged & bad_decimal(raw), "bad_number"))
        return self._findings(bound, checks)

    def _definition_rejects(self, target) -> DataFrame:
        d = self._definitions(target).withColumn("line_no", F.lit(4).cast("long"))
        p = F.col("priority_text")
        return self._findings(d, [("priority", p, bad_int(p, "bigint") & (p != "NA"), "bad_number")])

    def _maf_rejects(self) -> DataFrame:
        checks = [(c, F.lit(""), F.col(c).isNull(), "missing_required") for c in MAF_REQUIRED]
        checks += [(c, F.col(c), bad_int(c, t), "bad_number") for c, t in MAF_INT_COLUMNS.items()]
        return self._findings(self._maf_routed, checks)


# Target of each load, as route_data_files names it, and the Staging method producing it.
TARGET_LOADS = {
    "cancer_type": "cancer_types",
    "clinical_patient_attributes": "patient_attribute_definitions",
    "clinical_patient_attributes_values": "patient_attribute_values",
    "clinical_sample_attributes": "sample_attribute_definitions",
    "clinical_sample_attributes_values": "sample_attribute_values",
    "clinical_timeline": "timeline_events",
    "protein_level": "protein_levels",
    "copy_number_alteration_discrete": "cna_discrete",
    "copy_number_alteration_continuous": "cna_continuous",
    "copy_number_alteration_segmented": "cna_segments",
    "mrna_expression": "mrna_expression",
    "maf": "mutation_calls",
    "gene_panel": "gene_panels",
    "structural_variant": "structural_variants",
    "gistic": "gistic_peaks",
    "mutsig": "mutsig_genes",
    "geneset": "geneset_scores",
    "generic_assay": "generic_assay",
}
