"""Publishing queries and reports over the published tables.

Each query takes (spark, root) and publishes every finished change set of the
upload area from empty production tables, in the publish sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.plans.loads import Staging
from studyload.plans.publish import TABLE_COLUMNS, PublishPlan, publish_order
from studyload.sources.tables import StudyInputs


def plan_for(spark: SparkSession, root: str) -> PublishPlan:
    inputs = StudyInputs(spark, root)
    return PublishPlan(Staging(inputs), publish_order(inputs.change_set_log), inputs.gene_catalog,
                       inputs.reference_genomes)


def _table(spark, root, name) -> DataFrame:
    return plan_for(spark, root).table(name).select(*TABLE_COLUMNS[name])


def publish_cancer_types(spark, root):
    return _table(spark, root, "type_of_cancer")


def publish_studies(spark, root):
    return _table(spark, root, "cancer_study")


def publish_patients(spark, root):
    return _table(spark, root, "patient")


def publish_patient_attribute_meta(spark, root):
    return plan_for(spark, root).patient_attribute_meta.select(*TABLE_COLUMNS["clinical_attribute_meta"])


def publish_sample_attribute_meta(spark, root):
    return plan_for(spark, root).sample_attribute_meta.select(*TABLE_COLUMNS["clinical_attribute_meta"])


def publish_patient_values(spark, root):
    return _table(spark, root, "clinical_patient")


def publish_samples(spark, root):
    return _table(spark, root, "sample")


def publish_sample_values(spark, root):
    return _table(spark, root, "clinical_sample")


def publish_profiles(spark, root):
    return _table(spark, root, "genetic_profile")


def publish_mutation_events(spark, root):
    return _table(spark, root, "mutation_event")


def publish_mutations(spark, root):
    return _table(spark, root, "mutation")


def publish_structural_variants(spark, root):
    return plan_for(spark, root).structural_variant.drop("seq", "change_set_id")


def publish_dropped_rows(spark, root):
    return plan_for(spark, root).dropped_rows()


def publish_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Run the publishing job into a fresh warehouse and return its per-table report."""
    from studyload.plans.publishing import PublishJob
    from studyload.session import scratch_dir
    return PublishJob(StudyInputs(spark, root), scratch_dir(spark, "publish")).run()


# ------------------------------------------------------------------ reports on published tables
def _mutations_with_study(plan: PublishPlan) -> DataFrame:
    """Mutations with the study of their sample, by which the sample was found."""
    return plan.mutation.select("mutation_event_id", "genetic_profile_id", "sample_id", "entrez_gene_id", "cancer_study_id")


def patients_per_attribute_value(spark, root):
    plan = plan_for(spark, root)
    v = plan.clinical_patient.select("internal_id", "attr_id", "attr_value")
    p = plan.patient.select("internal_id", "cancer_study_id")
    s = plan.cancer_study.select("cancer_study_id", "cancer_study_identifier")
    return (v.join(p, "internal_id").join(s, "cancer_study_id")
            .groupBy("cancer_study_identifier", "attr_id", "attr_value")
            .agg(F.countDistinct("internal_id").alias("patients")))


def mutated_samples_per_gene(spark, root):
    plan = plan_for(spark, root)
    m = _mutations_with_study(plan).where(F.col("entrez_gene_id").isNotNull())
    per_gene = (m.select("cancer_study_id", "entrez_gene_id", "sample_id").distinct()
                .groupBy("cancer_study_id", "entrez_gene_id").agg(F.count("*").alias("mutated_samples")))
    per_study = (m.select("cancer_study_id", "sample_id").distinct()
                 .groupBy("cancer_study_id").agg(F.count("*").alias("study_samples")))
    genes = plan.genes.select(F.col("entrez_gene_id").cast("long").alias("entrez_gene_id"), "hugo_gene_symbol")
    return (per_gene.join(per_study, "cancer_study_id").join(genes, "entrez_gene_id", "left")
            .select("cancer_study_id", "entrez_gene_id", "hugo_gene_symbol", "mutated_samples", "study_samples",
                    (F.col("mutated_samples") / F.col("study_samples")).alias("frequency")))


def sample_mutation_counts(spark, root):
    plan = plan_for(spark, root)
    counts = (plan.mutation.groupBy("sample_id", "genetic_profile_id")
              .agg(F.countDistinct("mutation_event_id").alias("mutation_count"), F.count("*").alias("calls")))
    s = plan.sample.select(F.col("internal_id").alias("sample_id"), "stable_id")
    return counts.join(s, "sample_id").select("sample_id", "stable_id", "genetic_profile_id", "mutation_count",
                                              "calls")


def study_overview(spark, root):
    plan = plan_for(spark, root)
    studies = plan.cancer_study.select("cancer_study_id", "cancer_study_identifier")
    patients = plan.patient.groupBy("cancer_study_id").agg(F.count("*").alias("patients"))
    p = plan.patient.select(F.col("internal_id").alias("patient_id"), "cancer_study_id")
    samples = plan.sample.join(p, "patient_id").groupBy("cancer_study_id").agg(F.count("*").alias("samples"))
    profiles = plan.genetic_profile.groupBy("cancer_study_id").agg(F.count("*").alias("profiles"))
    muts = (_mutations_with_study(plan).groupBy("cancer_study_id")
            .agg(F.count("*").alias("mutations"), F.countDistinct("sample_id").alias("mutated_samples")))
    out = studies
    for part in (patients, samples, profiles, muts):
        out = out.join(part, "cancer_study_id", "left")
    return out.select("cancer_study_id", "cancer_study_identifier",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("patients", "samples", "profiles", "mutations", "mutated_samples")])


def patient_id_reuse(spark, root):
    plan = plan_for(spark, root)
    p = plan.patient.select("stable_id", "cancer_study_id").join(
        plan.cancer_study.select("cancer_study_id", "cancer_study_identifier"), "cancer_study_id")
    # A patient id is shared by at most as many studies as exist, so the
    # per-id list is bounded by the study count.
    return (p.groupBy("stable_id")
            .agg(F.countDistinct("cancer_study_id").alias("studies"),
                 F.array_sort(F.collect_set("cancer_study_identifier")).alias("study_identifiers"))
            .where(F.col("studies") >= 2))


def shared_mutation_events(spark, root):
    plan = plan_for(spark, root)
    m = _mutations_with_study(plan)
    return (m.groupBy("mutation_event_id")
            .agg(F.countDistinct("cancer_study_id").alias("studies"), F.countDistinct("sample_id").alias("samples"))
            .where(F.col("studies") >= 2))
