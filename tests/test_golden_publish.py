"""Publishing a hand-checked study: every production table row by row."""

import os

import pytest

from studyload.plans.loads import Staging
from studyload.plans.publish import EVENT_KEY, PublishPlan, publish_order
from studyload.plans.publish_queries import _mutations_with_study
from studyload.sources.tables import StudyInputs
from tests.golden import CS1, CS2, T, demo_study, staged_log, write_area


def plan_of(spark, root):
    inputs = StudyInputs(spark, root)
    return PublishPlan(Staging(inputs), publish_order(inputs.change_set_log), inputs.gene_catalog,
                       inputs.reference_genomes)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_area(spark, root, [demo_study("drop/aaaaaaaa", "demo", CS1)], staged_log(CS1))
    return plan_of(spark, root)


def test_cancer_types_and_study(golden):
    assert rows(golden.type_of_cancer, "type_of_cancer_id", "parent") == [("brca", "tissue")]
    assert rows(golden.cancer_study, "cancer_study_id", "cancer_study_identifier", "description", "pmid",
                "reference_genome_id", "public", "status") == [(1, "demo", "Pilot: two sites", "", 1, 0, 1)]


def test_patients_and_values(golden):
    assert rows(golden.patient, "internal_id", "stable_id", "cancer_study_id") == [(1, "P1", 1), (2, "P2", 1)]
    assert rows(golden.clinical_patient, "internal_id", "attr_id", "attr_value") == [
        (1, "AGE", "61"), (1, "SMOKER", "yes"), (2, "SMOKER", "no")]


def test_attribute_meta(golden):
    assert rows(golden.clinical_attribute_meta, "attr_id", "patient_attribute", "display_name", "priority") == [
        ("AGE", 1, "Age", 1), ("PURITY", 0, "Purity", 2), ("SAMPLE_TYPE", 0, "Type", 1), ("SMOKER", 1, "Smoker", 2)]


def test_samples_and_values(golden):
    assert rows(golden.sample, "internal_id", "stable_id", "sample_type", "patient_id") == [
        (1, "S1", "Primary", 1), (2, "S2", None, 1), (3, "S3", "Metastasis", 2)]
    assert rows(golden.clinical_sample, "internal_id", "attr_id", "attr_value") == [
        (1, "PURITY", "0.8"), (1, "SAMPLE_TYPE", "Primary"), (2, "PURITY", "0.5"), (3, "SAMPLE_TYPE", "Metastasis")]


def test_profiles(golden):
    assert rows(golden.genetic_profile, "genetic_profile_id", "stable_id", "show_profile_in_analysis_tab", "name") == [
        (1, "mutations", 1, "Mutations"), (2, "rna", 0, "RNA")]


def test_mutation_events_and_mutations(golden):
    assert rows(golden.mutation_event, "mutation_event_id", "entrez_gene_id", "chr", "start_position",
                "protein_change", "canonical_transcript", "keyword") == [
        (1, 1, "1", 100, "MUTATED", 1, ""), (2, 1, "3", 300, "MUTATED", 1, ""),
        (3, 2, "2", 200, "MUTATED", 1, ""), (4, 2, "3", 300, "MUTATED", 1, "")]
    assert rows(golden.mutation, "mutation_event_id", "sample_id") == [(1, 1), (1, 3), (2, 1), (3, 2), (4, 1)]
    assert rows(golden.mutation.where("mutation_event_id = 1 AND sample_id = 3"), "tumor_alt_count",
                "amino_acid_change", "genetic_profile_id") == [(None, "p.A1G", 1)]


def test_dropped_rows(golden):
    got = {(r.reason, r.dropped) for r in golden.dropped_rows().collect()}
    assert ("mutation_no_sample", 1) in got
    assert not any(reason == "patient_value_no_study" for reason, _ in got)


def test_second_study_reuses_ids_without_touching_first(spark, tmp_path):
    """A later change set with another study reusing P1 and S1 keeps the first study's rows."""
    root = str(tmp_path)
    write_area(spark, root, [demo_study("drop/aaaaaaaa", "demo", CS1),
                             demo_study("drop/bbbbbbbb", "other", CS2, with_types=False)],
               staged_log(CS1, CS2))
    plan = plan_of(spark, root)
    patients = rows(plan.patient, "internal_id", "stable_id", "cancer_study_id", "change_set_id")
    assert patients == [(1, "P1", 1, CS1), (2, "P2", 1, CS1), (3, "P1", 2, CS2), (4, "P2", 2, CS2)]
    events = rows(plan.mutation_event, "mutation_event_id", "change_set_id")
    assert [e for e, cs in events if cs == CS2] == []  # every locus already published by the first change set
    muts = rows(plan.mutation, "mutation_event_id", "sample_id", "change_set_id")
    assert len([m for m in muts if m[2] == CS2]) == 5
    report = {(r.change_set_id, r.table): (r.seq, r.rows_added) for r in plan.report().collect()}
    assert report[(CS1, "patient")] == (1, 2) and report[(CS2, "patient")] == (2, 2)
    assert report[(CS2, "cancer_study")] == (2, 1) and report[(CS2, "type_of_cancer")] == (2, 0)


def test_unfinished_change_set_is_not_published(spark, tmp_path):
    root = str(tmp_path)
    log = staged_log(CS1)[:1]  # only STARTED_STAGING
    write_area(spark, root, [demo_study("drop/aaaaaaaa", "demo", CS1)], log)
    plan = plan_of(spark, root)
    assert plan.cancer_study.count() == 0 and plan.report().count() == 0


def test_calls_meet_files_and_parents_without_an_exchange(spark, tmp_path):
    """One file or study may hold most calls, so they are not dealt by it."""
    root = str(tmp_path)
    write_area(spark, root, [demo_study("drop/aaaaaaaa", "demo", CS1)], staged_log(CS1))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = plan_of(spark, root)
        for calls in (plan.st.mutation_calls(), plan.calls_resolved):
            joins = calls._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin [file_path" not in joins
            assert "SortMergeJoin [cancer_study_id" not in joins
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_event_ids_are_the_same_without_other_columns(spark, tmp_path):
    root = str(tmp_path)
    write_area(spark, root, [demo_study("drop/aaaaaaaa", "demo", CS1), demo_study("drop/bbbbbbbb", "other", CS2)],
               staged_log(CS1, CS2))
    plan, other = plan_of(spark, root), plan_of(spark, root)
    key = ["mutation_event_id", *EVENT_KEY]
    assert rows(other.mutation_event.na.fill("").na.fill(0), *key) == rows(plan.event_ids.na.fill("").na.fill(0), *key)
    assert "variant_type" not in plan.event_ids.columns and "other" not in plan.calls_staged.columns
    columns = ["mutation_event_id", "sample_id", "genetic_profile_id"]
    assert rows(plan.mutation, *columns) == rows(other.mutation, *columns) != []


def test_mutations_know_their_study_without_a_join(spark, tmp_path):
    root = str(tmp_path)
    write_area(spark, root, [demo_study("drop/aaaaaaaa", "demo", CS1)], staged_log(CS1))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        found = _mutations_with_study(plan_of(spark, root))._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [sample_id" not in found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
