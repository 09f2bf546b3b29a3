"""Questions that join a cohort's mutations with its other data: copy number, survival, expression."""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyload.functions.columns import is_decimal_text
from studyload.operators.correlation import correlated_pairs
from studyload.operators.intervals import with_interval
from studyload.plans.loads import Staging
from studyload.plans.stage_queries import annex_staging
from studyload.sources.tables import StudyInputs

# A variance this small beside its terms is what rounding leaves of zero.
NO_VARIANCE = 1e-11


def call_segments(calls: DataFrame, segments: DataFrame) -> DataFrame:
    """Each mutation call with the copy-number segment of its sample that it lies in.

    Borders shared by neighbours belong to the later segment. Of overlapping segments the
    shortest is taken, then the one that starts first, then the lowest mean.
    """
    plain = lambda c: F.regexp_replace(c, "(?i)^chr", "")
    usable = segments.where("loc_start < loc_end and seg_mean is not null").select(
        "cancer_study_identifier", F.col("id").alias("tumor_sample_barcode"), plain("chrom").alias("_chromosome"),
        "loc_start", "loc_end", "seg_mean").dropna()
    rows = calls.select("meta_path", "line_no", "cancer_study_identifier", "tumor_sample_barcode", "start_position",
                        plain("chromosome").alias("_chromosome"))
    found = with_interval(rows, usable, ["cancer_study_identifier", "tumor_sample_barcode", "_chromosome"], "start_position",
                          "loc_start", "loc_end", [(F.col("loc_end") - F.col("loc_start")).alias("length"), "loc_start", "seg_mean"],
                          ["loc_start", "loc_end", "seg_mean"])
    return found.select("meta_path", "line_no", "loc_start", "loc_end", "seg_mean")


def mutation_copy_number(spark: SparkSession, root: str) -> DataFrame:
    """Annotate every mutation call with its copy-number segment, from the uploads' annex."""
    inputs = StudyInputs(spark, root)
    annex = StudyInputs(spark, root, {"meta_files": inputs.table("annex_files"), "data_lines": inputs.table("annex_lines")})
    return call_segments(Staging(inputs).mutation_calls(), Staging(annex).cna_segments())


@F.arrow_udf(T.DoubleType())
def upper_tail(chi_square: pa.Array) -> pa.Array:
    """Probability of a larger chi-square value with one degree of freedom."""
    return pa.array([None if x is None else math.erfc(math.sqrt(x / 2)) for x in chi_square.to_pylist()], pa.float64())


def log_rank(patients: DataFrame, mutated: DataFrame) -> DataFrame:
    """Log-rank test of every gene's mutated patients against the other patients of their cohort.

    ``patients`` (meta_path, patient_id, months, died), ``mutated`` (meta_path, patient_id,
    hugo_symbol), distinct. The sums over death times are taken once per cohort, as running
    sums up to each follow-up time, so a gene costs no more than its mutated patients: the
    share of mutated patients at risk enters the variance squared, and the k-th longest
    follow-up adds 2k - 1 to the square of their number.
    """
    cohort = Window.partitionBy("meta_path")
    times = patients.groupBy("meta_path", "months").agg(F.count("*").alias("n"), F.sum(F.col("died").cast("long")).alias("d"))
    at_risk = times.withColumn("n", F.sum("n").over(cohort.orderBy(F.desc("months"))))
    spread = F.when(F.col("n") > 1, F.col("d") * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(0.0)
    terms = {"expected": F.col("d") / F.col("n"), "linear": spread / F.col("n"), "square": spread / F.col("n") / F.col("n")}
    up_to = cohort.orderBy("months")
    sums = at_risk.select("meta_path", "months", *(F.sum(t).over(up_to).alias(name) for name, t in terms.items()))
    size = patients.groupBy("meta_path").agg(F.count("*").alias("patients"))

    rows = mutated.join(patients.join(sums, ["meta_path", "months"]), ["meta_path", "patient_id"])
    nth = F.row_number().over(Window.partitionBy("meta_path", "hugo_symbol").orderBy(F.desc("months")))
    genes = (rows.withColumn("square", (2 * nth - 1) * F.col("square")).groupBy("meta_path", "hugo_symbol")
             .agg(F.count("*").alias("mutated"), F.sum(F.col("died").cast("long")).alias("observed"),
                  F.sum("expected").alias("expected"), F.sum("linear").alias("linear"), F.sum("square").alias("square")))
    variance = F.col("linear") - F.col("square")
    chi = F.when(variance > NO_VARIANCE * F.col("linear"), F.pow(F.col("observed") - F.col("expected"), 2) / variance)
    return (genes.join(size, "meta_path").withColumn("chi", chi)
            .select("meta_path", "hugo_symbol", "mutated", (F.col("patients") - F.col("mutated")).alias("others"), "observed",
                    "expected", F.round("chi", 9).alias("chi_square"), upper_tail("chi").alias("p_value")))


def cohort_patients(values: DataFrame) -> DataFrame:
    """(meta_path, study, patient_id, months, died) of patients with a usable survival status and time."""
    wanted = values.where(F.col("attribute").isin("OS_STATUS", "OS_MONTHS"))
    of = lambda name: F.max_by(F.when(F.col("attribute") == name, F.col("value")),
                               F.when(F.col("attribute") == name, F.col("line_no")))
    rows = wanted.groupBy("meta_path", "cancer_study_identifier", "patient_id").agg(
        of("OS_STATUS").alias("status"), of("OS_MONTHS").alias("text"))
    months = F.when(is_decimal_text("text"), F.col("text").try_cast("double"))
    return (rows.withColumn("months", months).where("months >= 0 and (status like '1:%' or status like '0:%')")
            .select("meta_path", "cancer_study_identifier", "patient_id", "months", F.col("status").startswith("1:").alias("died")))


def survival_by_mutated_gene(spark: SparkSession, root: str) -> DataFrame:
    """Test for every gene of every cohort whether patients with a mutation in it survive differently."""
    staging = Staging(StudyInputs(spark, root))
    study = ["cancer_study_identifier"]
    owners = staging.sample_attribute_values().select(*study, "sample_id", "patient_id").distinct()
    called = (staging.mutation_calls().select(*study, F.col("tumor_sample_barcode").alias("sample_id"), "hugo_symbol").distinct()
              .join(owners, [*study, "sample_id"]).select(*study, "patient_id", "hugo_symbol").distinct())
    patients = cohort_patients(staging.patient_attribute_values())
    patients = patients.join(called.select(*study, "patient_id").distinct(), [*study, "patient_id"])
    mutated = patients.select("meta_path", *study, "patient_id").join(called.where("hugo_symbol <> ''"), [*study, "patient_id"])
    return log_rank(patients.drop(*study), mutated.drop(*study))


def altered_genes(calls: DataFrame, copies: DataFrame, variants: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per study, sample and gene that is mutated, amplified, deleted or rearranged.

    The four kinds of rows are stacked and aggregated once. Driver annotations mark a row, but
    make none. Rows without a sample or gene do not count.
    """
    blank = {"change": F.lit(None).cast("string"), **{c: F.lit(False) for c in ("amplified", "deleted", "rearranged", "driver")}}

    def tagged(rows: DataFrame, sample: str, gene: Column, **marks: Column) -> DataFrame:
        return rows.select("cancer_study_identifier", F.col(sample).alias("sample_id"), gene.alias("hugo_symbol"),
                           *(marks.get(name, value).alias(name) for name, value in blank.items()),
                           F.lit("driver" not in marks).alias("altered"))

    sites = F.explode(F.array_distinct(F.array("site1_hugo_symbol", "site2_hugo_symbol")))
    rows = [tagged(calls, "tumor_sample_barcode", F.col("hugo_symbol"), change=F.nullif("hgvsp_short", F.lit(""))),
            tagged(copies.where("value in (2, -2)"), "sample_id", F.col("hugo_symbol"),
                   amplified=F.col("value") == 2, deleted=F.col("value") == -2),
            tagged(variants, "sample_id", sites, rearranged=F.lit(True)),
            tagged(annotations.where("cbp_driver = 'Putative_Driver'"), "sample_id", F.col("hugo_symbol"), driver=F.lit(True))]
    found = reduce(DataFrame.unionByName, rows).where("sample_id <> '' and hugo_symbol not in ('', 'NA')")
    return (found.groupBy("cancer_study_identifier", "sample_id", "hugo_symbol")
            .agg(F.array_sort(F.collect_set("change")).alias("protein_changes"),
                 *(F.max(c).alias(c) for c in ("amplified", "deleted", "rearranged", "driver", "altered")))
            .where("altered").drop("altered"))


def altered_genes_per_sample(spark: SparkSession, root: str) -> DataFrame:
    """All altered genes of every sample, as an alteration matrix shows them."""
    staging = Staging(StudyInputs(spark, root))
    return altered_genes(staging.mutation_calls(), staging.cna_discrete(), staging.structural_variants(),
                         annex_staging(spark, root).driver_annotations())


def gene_coexpression(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every pair of genes across the samples of each mRNA expression file."""
    values = Staging(StudyInputs(spark, root)).mrna_expression().where(
        "genetic_alteration_type = 'MRNA_EXPRESSION' and hugo_symbol not in ('', 'NA')")
    pairs = correlated_pairs(values.select(F.col("meta_path").alias("file"), F.col("hugo_symbol").alias("item"), "sample_id", "value"))
    return pairs.select(F.col("file").alias("meta_path"), F.col("item_a").alias("gene_a"), F.col("item_b").alias("gene_b"),
                        "samples", "correlation")
