"""Staging and log queries against independent DuckDB reference SQL."""

import pytest

from studyload.plans import analysis, changesets, publish_queries, stage_queries
from studyload.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_root
from tests.support import assert_same

QUERIES = {
    "parse_meta_properties": stage_queries.parse_meta_properties,
    "discover_meta_files": stage_queries.discover_meta_files,
    "build_manifest": stage_queries.build_manifest,
    "route_data_files": stage_queries.route_data_files,
    "scan_file_headers": stage_queries.scan_file_headers,
    "case_list_members": stage_queries.case_list_members,
    "load_mrna_expression": stage_queries.load_mrna_expression,
    "load_cna_continuous": stage_queries.load_cna_continuous,
    "load_protein_levels": stage_queries.load_protein_levels,
    "load_geneset_scores": stage_queries.load_geneset_scores,
    "load_generic_assay": stage_queries.load_generic_assay,
    "load_gene_panels": stage_queries.load_gene_panels,
    "gene_panel_coverage": analysis.gene_panel_coverage,
    "load_cancer_types": stage_queries.load_cancer_types,
    "load_patient_attribute_values": stage_queries.load_patient_attribute_values,
    "load_sample_attribute_values": stage_queries.load_sample_attribute_values,
    "load_patient_attribute_definitions": stage_queries.load_patient_attribute_definitions,
    "load_sample_attribute_definitions": stage_queries.load_sample_attribute_definitions,
    "load_gistic_peaks": stage_queries.load_gistic_peaks,
    "load_cna_segments": stage_queries.load_cna_segments,
    "change_set_status": changesets.change_set_status,
    "change_set_timings": changesets.change_set_timings,
    "stalled_change_sets": changesets.stalled_change_sets,
    "latest_change_set_per_study": changesets.latest_change_set_per_study,
    "resolve_call_genes": analysis.resolve_call_genes,
    "load_mutation_calls": stage_queries.load_mutation_calls,
    "load_timeline_events": stage_queries.load_timeline_events,
    "load_structural_variants": stage_queries.load_structural_variants,
    "load_mutsig_genes": stage_queries.load_mutsig_genes,
    "load_cna_discrete": stage_queries.load_cna_discrete,
    "recurrent_protein_changes": analysis.recurrent_protein_changes,
    "gene_co_mutation_pairs": analysis.gene_co_mutation_pairs,
    "cna_alteration_frequency": analysis.cna_alteration_frequency,
    "expression_gene_stats": analysis.expression_gene_stats,
    "expression_zscores": analysis.expression_zscores,
    "treatment_spans": analysis.treatment_spans,
    "fraction_genome_altered": analysis.fraction_genome_altered,
    "gistic_peak_genes": analysis.gistic_peak_genes,
    "generic_assay_numeric_values": analysis.generic_assay_numeric_values,
    "protein_reference_parts": analysis.protein_reference_parts,
    "structural_variant_partners": analysis.structural_variant_partners,
    "samples_without_mutation_data": analysis.samples_without_mutation_data,
    "case_list_gaps": analysis.case_list_gaps,
    "merge_clinical_values": analysis.merge_clinical_values,
    "export_expression_matrix": analysis.export_expression_matrix,
    "clinical_attribute_completeness": analysis.clinical_attribute_completeness,
    "publish_cancer_types": publish_queries.publish_cancer_types,
    "publish_patients": publish_queries.publish_patients,
    "publish_patient_values": publish_queries.publish_patient_values,
    "publish_patient_attribute_meta": publish_queries.publish_patient_attribute_meta,
    "publish_sample_attribute_meta": publish_queries.publish_sample_attribute_meta,
    "publish_samples": publish_queries.publish_samples,
    "publish_sample_values": publish_queries.publish_sample_values,
    "publish_profiles": publish_queries.publish_profiles,
    "publish_mutation_events": publish_queries.publish_mutation_events,
    "publish_mutations": publish_queries.publish_mutations,
    "patients_per_attribute_value": publish_queries.patients_per_attribute_value,
    "mutated_samples_per_gene": publish_queries.mutated_samples_per_gene,
    "sample_mutation_counts": publish_queries.sample_mutation_counts,
    "study_overview": publish_queries.study_overview,
    "patient_id_reuse": publish_queries.patient_id_reuse,
    "shared_mutation_events": publish_queries.shared_mutation_events,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, folder):
    root = data_root(folder)
    df = QUERIES[name](spark, root)
    assert_same(df, root, REFERENCE_SQL[name])
