"""Staging queries: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the upload area's input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.operators.routing import ANNEX_ROUTES
from studyload.plans.checks import check_inputs as _check_inputs
from studyload.plans.loads import SV_COLUMNS, Staging
from studyload.sources import lines as _lines
from studyload.sources import meta as _meta
from studyload.sources.tables import StudyInputs


def staging(spark: SparkSession, root: str, extra_routes=None) -> Staging:
    return Staging(StudyInputs(spark, root), extra_routes=extra_routes)


def discover_meta_files(spark: SparkSession, root: str) -> DataFrame:
    return _meta.discover_meta_files(StudyInputs(spark, root).meta_files).drop("props")


def parse_meta_properties(spark: SparkSession, root: str) -> DataFrame:
    return _meta.parse_meta_properties(StudyInputs(spark, root).meta_files)


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    return _meta.build_manifest(StudyInputs(spark, root).meta_files).select(*_meta.MANIFEST_COLUMNS)


def route_data_files(spark: SparkSession, root: str) -> DataFrame:
    return staging(spark, root).routes.select("meta_path", "change_set_id", "data_path", "target")


def stage_manifest(spark: SparkSession, root: str) -> DataFrame:
    return _meta.stage_manifest(staging(spark, root).manifest)


def case_list_members(spark: SparkSession, root: str) -> DataFrame:
    return (_meta.case_list_members(staging(spark, root).manifest)
            .select("meta_path", "cancer_study_identifier", "stable_id", "position", "sample_id"))


def scan_file_headers(spark: SparkSession, root: str) -> DataFrame:
    return _lines.scan_file_headers(StudyInputs(spark, root).data_lines)


def check_inputs(spark: SparkSession, root: str) -> DataFrame:
    return _check_inputs(staging(spark, root))


def rejected_cells(spark: SparkSession, root: str) -> DataFrame:
    """Rejects of every load; the routed body lines are split once into a scratch table first."""
    from studyload.session import scratch_dir
    return Staging(StudyInputs(spark, root), work_dir=scratch_dir(spark, "rejects")).rejects()


def load_cancer_types(spark, root):
    return staging(spark, root).cancer_types().select(
        "meta_path", "line_no", "type_of_cancer", "name", "dedicated_color", "short_name",
        "parent_type_of_cancer")


def load_patient_attribute_definitions(spark, root):
    return staging(spark, root).patient_attribute_definitions().select(
        "meta_path", "attribute", "name", "description", "type", "priority")


def load_sample_attribute_definitions(spark, root):
    return staging(spark, root).sample_attribute_definitions().select(
        "meta_path", "attribute", "name", "description", "type", "priority")


def load_patient_attribute_values(spark, root):
    return staging(spark, root).patient_attribute_values().select(
        "meta_path", "line_no", "patient_id", "attribute", "value")


def load_sample_attribute_values(spark, root):
    return staging(spark, root).sample_attribute_values().select(
        "meta_path", "line_no", "patient_id", "sample_id", "attribute", "value")


def load_mrna_expression(spark, root):
    return staging(spark, root).mrna_expression().select(
        "meta_path", "genetic_alteration_type", "line_no", "hugo_symbol", "entrez_gene_id", "sample_id", "value")


def load_cna_discrete(spark, root):
    return staging(spark, root).cna_discrete().select(
        "meta_path", "line_no", "position", "hugo_symbol", "entrez_gene_id", "sample_id", "value")


def load_cna_continuous(spark, root):
    return staging(spark, root).cna_continuous().select(
        "meta_path", "line_no", "hugo_symbol", "entrez_gene_id", "sample_id", "value")


def load_protein_levels(spark, root):
    return staging(spark, root).protein_levels().select(
        "meta_path", "line_no", "position", "composite_element_ref", "sample_id", "value")


def load_geneset_scores(spark, root):
    return staging(spark, root).geneset_scores().select(
        "meta_path", "line_no", "position", "geneset_id", "sample_id", "value")


def load_generic_assay(spark, root):
    return staging(spark, root).generic_assay().select(
        "meta_path", "line_no", "position", "entity_stable_id", "attribute", "value")


def load_gene_panels(spark, root):
    return staging(spark, root).gene_panels().select(
        "meta_path", "line_no", "position", "sample_id", "profile_id", "panel_id")


def load_timeline_events(spark, root):
    return staging(spark, root).timeline_events().select(
        "meta_path", "line_no", "patient_id", "start_date", "stop_date", "event_type", "sample_id",
        "style_shape", "style_color", "other")


def load_cna_segments(spark, root):
    return staging(spark, root).cna_segments().select(
        "meta_path", "line_no", "id", "chrom", "loc_start", "loc_end", "num_mark", "seg_mean")


def load_gistic_peaks(spark, root):
    return staging(spark, root).gistic_peaks().select(
        "meta_path", "genetic_alteration_type", "line_no", "chromosome", "peak_start", "peak_end",
        "genes_in_region", "amp", "q_value")


def load_mutsig_genes(spark, root):
    return staging(spark, root).mutsig_genes().select("meta_path", "line_no", "rank", "gene", "n", "n_total",
                                                      "p", "q")


# Driver columns as annex files name them.
DRIVER_NAMES = {name: f"cbp_{name.lower()}"
                for name in ("Driver", "Driver_Annotation", "Driver_Tiers", "Driver_Tiers_Annotation")}


def annex_staging(spark: SparkSession, root: str, extra_routes=None) -> Staging:
    return Staging(StudyInputs(spark, root).with_annex(), extra_routes=[*ANNEX_ROUTES, *(extra_routes or [])],
                   header_renames={"driver_annotations": DRIVER_NAMES})


def load_driver_annotations(spark, root, extra_routes=None):
    """Driver annotation records (gene, sample, driver call and tier with their
    annotations) of every such file of the upload area and its annex.

    Files of other type pairs reach this table through ``extra_routes`` rows
    ending in ``"driver_annotations"``.
    """
    return annex_staging(spark, root, extra_routes).driver_annotations().select(
        "meta_path", "line_no", "hugo_symbol", "entrez_gene_id", "sample_id", "cbp_driver",
        "cbp_driver_annotation", "cbp_driver_tiers", "cbp_driver_tiers_annotation", "other")


RESOURCE_LEVELS = ("definition", "study", "patient", "sample")


def load_resources(spark, root, extra_routes=None):
    """Resource definitions and study, patient and sample resource links, one
    row per record, tagged with its level; columns a level lacks are NULL.

    Files of the upload area and its annex are read. Those of other type pairs
    reach these tables through ``extra_routes`` rows ending in
    ``"resource_definition"``, ``"resource_study"``, ``"resource_patient"`` or
    ``"resource_sample"``.
    """
    st = annex_staging(spark, root, extra_routes)
    parts = [st.resources(level).withColumn("level", F.lit(level)) for level in RESOURCE_LEVELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("level", "meta_path", "line_no", "resource_id", "display_name", "resource_type",
                      "description", "open_by_default", "priority", "patient_id", "sample_id", "url", "other")


SV_OUTPUT = ["meta_path", "line_no", *SV_COLUMNS, "other"]


def load_structural_variants(spark, root):
    return staging(spark, root).structural_variants().select(*SV_OUTPUT)


MAF_OUTPUT = ["meta_path", "line_no", "hugo_symbol", "entrez_gene_id", "center", "ncbi_build", "chromosome",
              "start_position", "end_position", "strand", "variant_classification", "variant_type",
              "reference_allele", "tumor_seq_allele1", "tumor_seq_allele2", "dbsnp_rs", "tumor_sample_barcode",
              "matched_norm_sample_barcode", "mutation_status", "validation_status", "sequencer",
              "hgvsp_short", "t_alt_count", "t_ref_count", "n_alt_count", "n_ref_count", "other"]


def load_mutation_calls(spark, root):
    return staging(spark, root).mutation_calls().select(*MAF_OUTPUT)


def stage_study(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole staging job into a fresh warehouse folder and return its row counts."""
    from studyload.plans.staging import StageJob
    from studyload.session import scratch_dir
    job = StageJob(StudyInputs(spark, root), scratch_dir(spark, "stage"))
    return job.run()
