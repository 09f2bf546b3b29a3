"""Route manifest rows to staging tables by (alteration type, datatype).

The route table is a fixed list of type pairs, so it is broadcast; the
manifest itself can be any size. Extra routes (a new file kind) are passed
in as more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (genetic_alteration_type, datatype, staging target), matched exactly.
ROUTES = [
    ("CANCER_TYPE", "CANCER_TYPE", "cancer_type"),
    ("CLINICAL", "PATIENT_ATTRIBUTES", "clinical_patient_attributes"),
    ("CLINICAL", "PATIENT_ATTRIBUTES", "clinical_patient_attributes_values"),
    ("CLINICAL", "SAMPLE_ATTRIBUTES", "clinical_sample_attributes"),
    ("CLINICAL", "SAMPLE_ATTRIBUTES", "clinical_sample_attributes_values"),
    ("CLINICAL", "TIMELINE", "clinical_timeline"),
    ("PROTEIN_LEVEL", "LOG2-VALUE", "protein_level"),
    ("PROTEIN_LEVEL", "Z-SCORE", "protein_level"),
    ("PROTEIN_LEVEL", "CONTINUOUS", "protein_level"),
    ("COPY_NUMBER_ALTERATION", "DISCRETE", "copy_number_alteration_discrete"),
    ("COPY_NUMBER_ALTERATION", "DISCRETE_LONG", "copy_number_alteration_discrete"),
    ("COPY_NUMBER_ALTERATION", "CONTINUOUS", "copy_number_alteration_continuous"),
    ("COPY_NUMBER_ALTERATION", "LOG2-VALUE", "copy_number_alteration_continuous"),
    ("COPY_NUMBER_ALTERATION", "SEG", "copy_number_alteration_segmented"),
    ("MRNA_EXPRESSION", "CONTINUOUS", "mrna_expression"),
    ("MRNA_EXPRESSION", "Z-SCORE", "mrna_expression"),
    ("METHYLATION", "CONTINUOUS", "mrna_expression"),
    ("MUTATION_EXTENDED", "MAF", "maf"),
    ("MUTATION_UNCALLED", "MAF", "maf"),
    ("GENE_PANEL_MATRIX", "GENE_PANEL_MATRIX", "gene_panel"),
    ("STRUCTURAL_VARIANT", "SV", "structural_variant"),
    ("GISTIC_GENES_AMP", "Q-VALUE", "gistic"),
    ("GISTIC_GENES_DEL", "Q-VALUE", "gistic"),
    ("MUTSIG", "Q-VALUE", "mutsig"),
    ("GENESET_SCORE", "GSVA-SCORE", "geneset"),
    ("GENESET_SCORE", "P-VALUE", "geneset"),
    ("GENERIC_ASSAY", "LIMIT-VALUE", "generic_assay"),
    ("GENERIC_ASSAY", "BINARY", "generic_assay"),
    ("GENERIC_ASSAY", "CATEGORICAL", "generic_assay"),
]

# Pairs of the files that only an annex brings.
ANNEX_ROUTES = [
    ("DRIVER_ANNOTATION", "DRIVER_ANNOTATION", "driver_annotations"),
    ("RESOURCE", "DEFINITION", "resource_definition"),
    ("RESOURCE", "STUDY", "resource_study"),
    ("RESOURCE", "PATIENT", "resource_patient"),
    ("RESOURCE", "SAMPLE", "resource_sample"),
]


def route_table(spark: SparkSession, extra_routes: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The route pairs as a literal relation (so the planner knows it is tiny)."""
    rows = ROUTES + list(extra_routes or [])
    entries = F.array(*[F.struct(F.lit(a).alias("route_type"), F.lit(b).alias("route_datatype"),
                                 F.lit(c).alias("target")) for a, b, c in rows])
    return spark.range(1).select(F.inline(entries))


def _candidates(manifest: DataFrame) -> DataFrame:
    return manifest.where((F.col("data_path") != "") & (F.col("genetic_alteration_type") != ""))


def route(manifest: DataFrame, extra_routes=None) -> DataFrame:
    """One row per (manifest row, target) for manifest rows with a data file and a known pair."""
    routes = F.broadcast(route_table(manifest.sparkSession, extra_routes))
    cond = ((F.col("genetic_alteration_type") == F.col("route_type"))
            & (F.col("datatype") == F.col("route_datatype")))
    return _candidates(manifest).join(routes, cond, "inner").drop("route_type", "route_datatype")


def unknown_pairs(manifest: DataFrame, extra_routes=None) -> DataFrame:
    """Manifest rows with a data file and a type whose pair has no route."""
    routes = F.broadcast(route_table(manifest.sparkSession, extra_routes))
    cond = ((F.col("genetic_alteration_type") == F.col("route_type"))
            & (F.col("datatype") == F.col("route_datatype")))
    return _candidates(manifest).join(routes, cond, "left_anti")
