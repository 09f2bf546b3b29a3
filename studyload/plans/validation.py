"""Validation of staged uploads: do their samples, patients, genes, values and genomes fit together?"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.functions.columns import is_decimal_text
from studyload.operators.genes import BROADCAST_GENE_LIMIT, bounded_broadcast
from studyload.plans.loads import Staging
from studyload.session import scratch_dir
from studyload.sources.tables import StudyInputs

LOG_SCHEMA = "change_set_id string, status string, logged_at timestamp, note string"
OWNER = ["change_set_id", "cancer_study_identifier"]
STUDY = "cancer_study_identifier"
NOT_APPLICABLE = "[Not Applicable]"


def findings(staging: Staging, genes: DataFrame, genomes: DataFrame) -> DataFrame:
    """(change_set_id, cancer_study_identifier, rule, subject, rows) of everything that does not fit.

    Rows are counted by subject before they meet what was declared, so that only distinct
    samples, patients and genes are joined.
    """
    def counted(rows: DataFrame, rule: str, subject: Column | str) -> DataFrame:
        subject = F.col(subject) if isinstance(subject, str) else subject
        return (rows.groupBy(*OWNER, subject.alias("subject")).agg(F.count("*").alias("rows"))
                .select(*OWNER, F.lit(rule).alias("rule"), "subject", "rows"))

    def undeclared(found: DataFrame, declared: DataFrame, column: str) -> DataFrame:
        return found.join(declared.select(STUDY, F.col(column).alias("subject")).distinct(), [STUDY, "subject"], "left_anti")

    patients, samples, calls = staging.patient_attribute_values(), staging.sample_attribute_values(), staging.mutation_calls()
    sampled = [calls.withColumn("sample_id", F.col("tumor_sample_barcode")), staging.cna_discrete(), staging.cna_continuous(),
               staging.mrna_expression(), staging.protein_levels(), staging.geneset_scores(), staging.gene_panels(),
               staging.structural_variants()]
    used = reduce(DataFrame.unionByName, (counted(t.where("sample_id <> ''"), "undeclared_sample", "sample_id") for t in sampled))
    used = used.groupBy(*OWNER, "rule", "subject").agg(F.sum("rows").alias("rows"))

    of_numbers = [definitions.where("type = 'NUMBER'").select("meta_path", "attribute").distinct()
                  for definitions in (staging.patient_attribute_definitions(), staging.sample_attribute_definitions())]
    wrong = ~F.col("value").isin("", NOT_APPLICABLE) & ~is_decimal_text("value")
    texts = reduce(DataFrame.unionByName, (
        values.where(wrong).join(numbers, ["meta_path", "attribute"], "left_semi").select(*OWNER, "attribute")
        for values, numbers in zip((patients, samples), of_numbers)))

    known = bounded_broadcast(genes, BROADCAST_GENE_LIMIT)
    named = calls.groupBy(*OWNER, "hugo_symbol", "entrez_gene_id").agg(F.count("*").alias("rows"))
    unknown = (named.join(known, F.col("hugo_symbol") == F.col("hugo_gene_symbol"), "left_anti")
               .withColumnRenamed("entrez_gene_id", "called_id")
               .join(known, F.col("called_id").cast("long") == F.col("entrez_gene_id"), "left_anti")
               .groupBy(*OWNER, F.col("hugo_symbol").alias("subject")).agg(F.sum("rows").alias("rows"))
               .select(*OWNER, F.lit("unknown_gene").alias("rule"), "subject", "rows"))
    genome = F.col("other").getItem("reference_genome")
    builds = staging.manifest.where(genome != "").select(*OWNER, genome.alias("name"))
    parts = [undeclared(used, samples, "sample_id"),
             undeclared(counted(samples, "undeclared_patient", "patient_id"), patients, "patient_id"),
             counted(texts, "not_a_number", "attribute"), unknown,
             counted(builds.join(genomes, "name", "left_anti"), "unknown_genome", "name")]
    return reduce(DataFrame.unionByName, parts).select(*OWNER, "rule", "subject", "rows")


def validate_uploads(inputs: StudyInputs, warehouse: str) -> DataFrame:
    """Validate all change sets and write what does not fit to ``validation_findings``.

    ``validation_log`` gets a STARTED_VALIDATION and a FINISHED_VALIDATION row for each change
    set. Staged and published tables are only read; findings of an earlier validation are replaced.
    """
    spark = inputs.spark
    staging = Staging(inputs, work_dir=scratch_dir(spark, "validation"))
    change_sets = [r[0] for r in staging.manifest.select("change_set_id").distinct().collect()]

    def log(status: str) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        (spark.createDataFrame([(c, status, now, None) for c in change_sets], LOG_SCHEMA)
         .write.mode("append").parquet(f"{warehouse}/validation_log"))

    log("STARTED_VALIDATION")
    found = findings(staging, inputs.gene_catalog, inputs.reference_genomes)
    found.write.mode("overwrite").parquet(f"{warehouse}/validation_findings")
    log("FINISHED_VALIDATION")
    return spark.read.schema(found.schema).parquet(f"{warehouse}/validation_findings")


def validate_change_sets(spark: SparkSession, root: str) -> DataFrame:
    """Everything in the uploads that does not fit together, with the rows concerned."""
    return validate_uploads(StudyInputs(spark, root), scratch_dir(spark, "validated"))
