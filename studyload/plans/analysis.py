"""Analyses over staged data: each query takes (spark, root).

They read the typed staging loads directly, so they cover every uploaded
change set, published or not. Aggregations combine map-side before their
shuffle; distinct counts are two-level aggregations so that a hot key (one
gene holding a tenth of all calls) sends one record per partition, not one
per call, to a single reducer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.functions.columns import INT_PATTERN, strip_ws, to_decimal
from studyload.operators.cooccurrence import co_occurrence_pairs
from studyload.operators.genes import resolve_genes
from studyload.plans.clinical_table import merge_clinical, read_clinical_values
from studyload.plans.loads import Staging
from studyload.session import scratch_dir
from studyload.sources.lines import by_path, file_headers, files_of
from studyload.sources.meta import case_list_members as _case_list_members
from studyload.sources.tables import StudyInputs

# Cells that do not count as a usable clinical value.
UNUSABLE_CLINICAL = ("NA", "[Not Available]", "[Not Applicable]", "")
# Generic-assay columns that describe the entity rather than a sample.
ASSAY_DESCRIPTIVE = ("NAME", "DESCRIPTION", "URL", "")


def _st(spark: SparkSession, root: str) -> Staging:
    return Staging(StudyInputs(spark, root))


def _distinct_count(df: DataFrame, keys: list[str], counted: list[str], name: str) -> DataFrame:
    return df.select(*keys, *counted).distinct().groupBy(*keys).agg(F.count("*").alias(name))


def recurrent_protein_changes(spark, root):
    calls = _st(spark, root).mutation_calls()
    pairs = calls.select("hugo_symbol", "hgvsp_short", "cancer_study_identifier", "tumor_sample_barcode").distinct()
    return (pairs.groupBy("hugo_symbol", "hgvsp_short")
            .agg(F.count(F.when(F.col("tumor_sample_barcode").isNotNull(), 1)).alias("samples"),
                 F.countDistinct("cancer_study_identifier").alias("studies"))
            .where(F.col("samples") >= 2))


# Pairs carried together by fewer samples than this are not reported.
MIN_CO_MUTATED = 5


def gene_co_mutation_pairs(spark, root):
    """Per study, gene pairs mutated together in at least ``MIN_CO_MUTATED``
    samples, with each gene's own mutated-sample count.

    Samples and symbols come from the staged calls of every change set; a pair
    is counted once per study sample however many calls or uploads carry it.
    The counts are a sparse matrix product taken in blocks (see
    ``studyload.operators.cooccurrence``), never a list of pairs per sample.
    """
    calls = _st(spark, root).mutation_calls()
    return co_occurrence_pairs(calls, "cancer_study_identifier", "tumor_sample_barcode", "hugo_symbol",
                               min_both=MIN_CO_MUTATED)


def cna_alteration_frequency(spark, root):
    d = _st(spark, root).cna_discrete().select("cancer_study_identifier", "hugo_symbol", "sample_id", "value")
    per_sample = (d.groupBy("cancer_study_identifier", "hugo_symbol", "sample_id")
                  .agg(F.max((F.col("value") == 2).cast("int")).alias("amp"),
                       F.max((F.col("value") == -2).cast("int")).alias("del")))
    return (per_sample.groupBy("cancer_study_identifier", "hugo_symbol")
            .agg(F.count("*").alias("profiled"), F.sum("amp").cast("long").alias("amplified"),
                 F.sum("del").cast("long").alias("deleted")))


def expression_gene_stats(spark, root):
    e = _st(spark, root).mrna_expression().where(F.col("value").isNotNull())
    v = F.col("value").cast("double")
    return (e.groupBy("meta_path", "genetic_alteration_type", "hugo_symbol")
            .agg(F.count("*").alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"))
            .select("meta_path", "genetic_alteration_type", "hugo_symbol", "n", "mean",
                    F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min_value", "max_value"))


def expression_zscores(spark, root):
    e = (_st(spark, root).mrna_expression()
         .where((F.col("genetic_alteration_type") == "MRNA_EXPRESSION") & F.col("value").isNotNull()))
    v = F.col("value").cast("double")
    # Blank symbols can hold a large share of a file's cells, so the statistics are
    # combined before the shuffle and joined back instead of taken over a window.
    stats = e.groupBy(F.col("meta_path").alias("path"), F.col("hugo_symbol").alias("symbol")).agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
    same = (F.col("meta_path") == F.col("path")) & F.col("hugo_symbol").eqNullSafe(F.col("symbol"))
    z = F.when(F.col("sd") != 0, (v - F.col("mean")) / F.col("sd"))
    return e.join(stats, same).select("meta_path", "line_no", "sample_id", "hugo_symbol", z.alias("z"))


def fraction_genome_altered(spark, root):
    s = (_st(spark, root).cna_segments()
         .where(F.col("loc_start").isNotNull() & F.col("loc_end").isNotNull() & F.col("seg_mean").isNotNull()
                & (F.col("loc_end") > F.col("loc_start"))))
    length = F.col("loc_end") - F.col("loc_start")
    return (s.groupBy("meta_path", "id")
            .agg(F.sum(length).alias("measured"),
                 F.sum(F.when(F.abs(F.col("seg_mean")) >= F.lit(0.2).cast("float"), length).otherwise(0))
                 .alias("altered"))
            .select("meta_path", "id", "measured", "altered",
                    (F.col("altered") / F.col("measured")).alias("fraction")))


def clinical_attribute_completeness(spark, root):
    st = _st(spark, root)
    parts = []
    for target in ("clinical_patient_attributes_values", "clinical_sample_attributes_values"):
        r = st.routed(target)
        body = st.body(target)
        entities = body.groupBy("meta_path").agg(F.count("*").alias("entities"))
        filled = (body.select("meta_path", F.posexplode("cells").alias("pos0", "cell"))
                  .where(~F.col("cell").isin(*UNUSABLE_CLINICAL))
                  .groupBy("meta_path", "pos0").agg(F.count("*").alias("filled")))
        hdr = file_headers(files_of(st.lines, r)).select("file_path", F.split("header", "\t", -1).alias("h"))
        attrs = (by_path(r).join(hdr, "file_path")
                 .select("meta_path", "h", F.posexplode("h").alias("pos0", "attribute"))
                 .where(~F.col("attribute").isin("PATIENT_ID", "SAMPLE_ID")
                        & (F.array_position("h", F.col("attribute")) == F.col("pos0") + 1))
                 .drop("h"))
        parts.append(attrs.join(entities, "meta_path", "left").join(filled, ["meta_path", "pos0"], "left")
                     .select("meta_path", "attribute", F.coalesce("entities", F.lit(0)).alias("entities"),
                             F.coalesce("filled", F.lit(0)).alias("filled")))
    out = parts[0].unionByName(parts[1])
    return out.select("meta_path", "attribute", "entities", "filled",
                      F.when(F.col("entities") > 0, F.col("filled") / F.col("entities")).alias("fraction"))


def case_list_gaps(spark, root):
    st = _st(spark, root)
    members = _case_list_members(st.manifest)
    declared = st.sample_attribute_values().select("change_set_id", "cancer_study_identifier", "sample_id")
    return (members.join(declared, ["change_set_id", "cancer_study_identifier", "sample_id"], "left_anti")
            .select("meta_path", "sample_id").distinct())


def samples_without_mutation_data(spark, root):
    st = _st(spark, root)
    keys = ["change_set_id", "cancer_study_identifier"]
    declared = st.sample_attribute_values().select(*keys, "sample_id").distinct()
    calls = st.mutation_calls().select(*keys, F.col("tumor_sample_barcode").alias("sample_id"))
    with_calls = calls.select(*keys).distinct()
    return (declared.join(with_calls, keys, "left_semi")
            .join(calls.distinct(), [*keys, "sample_id"], "left_anti"))


def gene_panel_coverage(spark, root):
    g = _st(spark, root).gene_panels()
    return _distinct_count(g, ["cancer_study_identifier", "profile_id", "panel_id"], ["sample_id"], "samples")


def structural_variant_partners(spark, root):
    sv = _st(spark, root).structural_variants()
    keys = ["site1_hugo_symbol", "site2_hugo_symbol"]
    events = sv.groupBy(*keys).agg(F.count("*").alias("events"))
    samples = (sv.select(*keys, "cancer_study_identifier", "sample_id").distinct()
               .groupBy(*keys).agg(F.count("*").alias("samples")))
    return events.join(samples, [events[k].eqNullSafe(samples[k]) for k in keys]).select(
        *[events[k] for k in keys], "samples", "events")


def gistic_peak_genes(spark, root):
    g = _st(spark, root).gistic_peaks().where(F.col("genes_in_region").isNotNull())
    genes = F.array_distinct(F.filter(F.transform(F.split("genes_in_region", ",", -1), strip_ws), lambda s: s != ""))
    return g.select("meta_path", "line_no", F.explode(genes).alias("gene"), "genetic_alteration_type", "chromosome",
                    "peak_start", "peak_end", "q_value")


def generic_assay_numeric_values(spark, root):
    g = _st(spark, root).generic_assay().where(~F.col("attribute").isin(*ASSAY_DESCRIPTIVE))
    qualifier = F.when(F.col("value").startswith(">"), ">").when(F.col("value").startswith("<"), "<").otherwise("")
    rest = F.when(qualifier != "", F.expr("substr(value, 2)")).otherwise(F.col("value"))
    return g.select("meta_path", "line_no", "position", "entity_stable_id", F.col("attribute").alias("sample_id"),
                    qualifier.alias("qualifier"), to_decimal(rest, "double").alias("number"))


def protein_reference_parts(spark, root):
    refs = _st(spark, root).protein_levels().select("composite_element_ref").distinct()
    ref = F.col("composite_element_ref")
    has_bar = F.instr(ref, "|") > 0
    genes = F.filter(F.split(F.substring_index(ref, "|", 1), " ", -1), lambda s: s != "")
    antibody = F.when(has_bar, F.expr("substr(composite_element_ref, instr(composite_element_ref, '|') + 1)")) \
        .otherwise(F.lit(""))
    return refs.select("composite_element_ref", genes.alias("genes"), antibody.alias("antibody"))


def treatment_spans(spark, root):
    t = _st(spark, root).timeline_events().where(F.col("event_type") == "TREATMENT")
    agent = F.coalesce(F.col("other").getItem("AGENT"), F.lit(""))
    both = F.col("start_date").isNotNull() & F.col("stop_date").isNotNull()
    return (t.groupBy("meta_path", "patient_id", agent.alias("agent"))
            .agg(F.count("*").alias("events"), F.min("start_date").alias("first_start"),
                 F.sum(F.when(both, F.col("stop_date") - F.col("start_date"))).alias("treated_days"),
                 F.count(F.when(F.col("stop_date").isNull(), 1)).alias("open_events")))


def export_expression_matrix(spark, root):
    e = _st(spark, root).mrna_expression()
    keys = ["meta_path", "hugo_symbol"]
    first = (e.groupBy(*keys, "sample_id")
             .agg(F.min_by(F.struct("value"), "line_no").alias("v"), F.min("entrez_gene_id").alias("entrez")))
    # A gene's row holds one entry per sample column of its file: bounded by the file's width.
    return (first.groupBy(*keys)
            .agg(F.min("entrez").alias("entrez_gene_id"),
                 F.map_from_entries(F.collect_list(F.struct("sample_id", F.col("v.value")))).alias("values")))


def approx_mutated_samples_per_gene(spark, root):
    """Distinct tumour samples per gene symbol, from one mergeable sketch for each symbol.

    With 2^14 slots a sketch is exact or nearly so for small groups and within
    about one percent for large ones. Symbols without a named sample count 0.
    """
    calls = StudyInputs(spark, root).mutation_calls.where(F.col("hugo_symbol").isNotNull())
    sample = F.when(F.col("tumor_sample_barcode").isNotNull(),
                    F.concat_ws("\u0000", "file_path", "tumor_sample_barcode"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(sample, F.lit(14)))
    return calls.groupBy("hugo_symbol").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("samples"))


def approx_expression_quantiles(spark, root):
    e = _st(spark, root).mrna_expression().where(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], 10000)
    return (e.groupBy("meta_path", "hugo_symbol")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("meta_path", "hugo_symbol", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


def resolve_call_genes(spark, root):
    inputs = StudyInputs(spark, root)
    calls = inputs.mutation_calls
    text = F.when(F.col("entrez_gene_id").isNull() | (F.col("entrez_gene_id") == "NA"), F.lit("")) \
        .otherwise(F.col("entrez_gene_id"))
    pairs = (calls.groupBy("hugo_symbol", text.alias("entrez_text")).agg(F.count("*").alias("calls"))
             .withColumn("entrez", F.when(F.col("entrez_text").rlike(INT_PATTERN),
                                          F.col("entrez_text").try_cast("long"))))
    matched = resolve_genes(pairs, inputs.gene_catalog, entrez_col="entrez", symbol_col="hugo_symbol",
                            out_col="entrez_gene_id")
    cat = inputs.gene_catalog.select(F.col("entrez_gene_id").cast("long").alias("_cid"),
                                     F.col("hugo_gene_symbol").alias("_csym"))
    matched = matched.join(cat, F.col("entrez_gene_id") == F.col("_cid"), "left")
    by_id = F.col("entrez").isNotNull() & (F.col("entrez") == F.col("entrez_gene_id"))
    by_sym = F.col("_csym").isNotNull() & (F.col("_csym") == F.col("hugo_symbol"))
    kind = (F.when(F.col("entrez_gene_id").isNull(), "none").when(by_id & by_sym, "both")
            .when(by_id, "id").otherwise("symbol"))
    return matched.select("hugo_symbol", "entrez_text", "entrez_gene_id", kind.alias("match_kind"), "calls")


def cancer_type_roots(spark, root):
    """Follow parent links to the root by pointer doubling: log2(n) rounds of joins."""
    ct = _st(spark, root).cancer_types()
    parents = (ct.groupBy("type_of_cancer")
               .agg(F.min(F.when(F.col("parent_type_of_cancer") != "", F.col("parent_type_of_cancer")))
                    .alias("parent")))
    parents = parents.checkpoint(eager=True)
    n = parents.count()
    staged = parents.select(F.col("type_of_cancer").alias("_p"))
    nxt = (parents.join(staged, parents["parent"] == staged["_p"], "left")
           .select("type_of_cancer",
                   F.when(F.col("_p").isNotNull() & (F.col("parent") != F.col("type_of_cancer")), F.col("parent"))
                   .alias("next")))
    nxt = nxt.checkpoint(eager=True)
    # jump: node -> (to, links followed); terminal nodes point at themselves.
    jump = nxt.select(F.col("type_of_cancer").alias("node"),
                      F.coalesce("next", "type_of_cancer").alias("to"),
                      F.when(F.col("next").isNotNull(), 1).otherwise(0).alias("k"))
    rounds = max(1, math.ceil(math.log2(max(n, 1))) + 1)
    for _ in range(rounds):
        j2 = jump.select(F.col("node").alias("_n"), F.col("to").alias("_to"), F.col("k").alias("_k"))
        jump = (jump.join(j2, jump["to"] == j2["_n"])
                .select("node", F.col("_to").alias("to"), (F.col("k") + F.col("_k")).alias("k")))
        jump = jump.checkpoint(eager=True)
    terminal = nxt.select(F.col("type_of_cancer").alias("_t"), F.col("next").isNull().alias("_terminal"))
    out = jump.join(terminal, jump["to"] == terminal["_t"])
    return out.select(F.col("node").alias("type_of_cancer"),
                      F.when(F.col("_terminal"), F.col("to")).alias("root"),
                      F.when(F.col("_terminal"), F.col("k")).cast("int").alias("depth"))


def merged_clinical_values(st: Staging, log: DataFrame) -> DataFrame:
    """Latest finished value of every (study, patient, attribute); later uploads win."""
    finished = (log.where(F.col("status") == "FINISHED_STAGING").groupBy("change_set_id")
                .agg(F.min("logged_at").alias("finished_at")))
    v = st.patient_attribute_values().join(finished, "change_set_id")
    rank = F.struct("finished_at", "change_set_id", "line_no", "meta_path")
    return (v.groupBy("cancer_study_identifier", "patient_id", "attribute")
            .agg(F.max_by(F.struct("value", "change_set_id", "finished_at"), rank).alias("w"))
            .select("cancer_study_identifier", "patient_id", "attribute", "w.*"))


def merge_clinical_values(spark, root):
    """Merge all finished uploads into a clinical table and return it."""
    inputs, table = StudyInputs(spark, root), scratch_dir(spark, "clinical")
    merge_clinical(spark, table, merged_clinical_values(Staging(inputs), inputs.change_set_log))
    return read_clinical_values(spark, table).drop("finished_at", "part")
