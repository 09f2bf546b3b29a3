"""Publishing: finished change sets into normalised production tables.

Change sets are published in order of their earliest ``FINISHED_STAGING``
time, then id; ``seq`` is that 1-based position. Publishing one change set
at a time, each step seeing what earlier steps and change sets wrote, is
equivalent to a set-based plan over all of them at once:

* a row resolves its parent (study, patient, sample, profile) only if that
  parent was published at the same or an earlier ``seq``;
* a natural key is published by the first ``seq`` that stages it, taking its
  attributes from that change set's rows;
* new ids continue after the table's maximum, in (seq, natural key) order.

So every table is a handful of joins and aggregations over all change sets,
and ids come from :func:`studyload.operators.ids.assign_ids`. Rows already in
the production tables (``existing``) count as published before every new
change set.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyload.operators.genes import bounded_broadcast, resolve_genes
from studyload.operators.ids import assign_ids, max_id
from studyload.plans.loads import Staging
from studyload.session import stored

# Production tables in publishing order, with their columns.
TABLE_COLUMNS = {
    "type_of_cancer": ["type_of_cancer_id", "name", "dedicated_color", "short_name", "parent"],
    "cancer_study": ["cancer_study_id", "cancer_study_identifier", "type_of_cancer_id", "name", "description",
                     "public", "pmid", "groups", "citation", "status", "import_date", "reference_genome_id"],
    "patient": ["internal_id", "stable_id", "cancer_study_id"],
    "clinical_attribute_meta": ["attr_id", "display_name", "description", "datatype", "patient_attribute",
                                "priority", "cancer_study_id"],
    "clinical_patient": ["internal_id", "attr_id", "attr_value"],
    "sample": ["internal_id", "stable_id", "sample_type", "patient_id"],
    "clinical_sample": ["internal_id", "attr_id", "attr_value"],
    "genetic_profile": ["genetic_profile_id", "stable_id", "cancer_study_id", "genetic_alteration_type",
                        "generic_assay_type", "datatype", "name", "description", "show_profile_in_analysis_tab",
                        "pivot_threshold", "sort_order", "patient_level"],
    "mutation_event": ["mutation_event_id", "entrez_gene_id", "chr", "start_position", "end_position",
                       "reference_allele", "tumor_seq_allele", "protein_change", "mutation_type", "ncbi_build",
                       "strand", "variant_type", "db_snp_rs", "db_snp_val_status", "canonical_transcript",
                       "keyword"],
    "mutation": ["mutation_event_id", "genetic_profile_id", "sample_id", "entrez_gene_id", "center", "sequencer",
                 "mutation_status", "validation_status", "tumor_seq_allele1", "tumor_seq_allele2",
                 "matched_norm_sample_barcode", "tumor_alt_count", "tumor_ref_count", "normal_alt_count",
                 "normal_ref_count", "amino_acid_change"],
}
TABLES = list(TABLE_COLUMNS)
EVENT_KEY = ["entrez_gene_id", "chr", "start_position", "end_position", "reference_allele", "mutation_type"]
EVENT_KEY_TYPES = {"entrez_gene_id": "long", "start_position": "long", "end_position": "long"}
STUDY_FIELDS = ["type_of_cancer", "name", "description", "pmid", "groups", "citation"]
PROFILE_FIELDS = ["generic_assay_type", "pivot_threshold", "sort_order", "patient_level"]
MUTATION_COPIED = {"center": "center", "sequencer": "sequencer", "mutation_status": "mutation_status",
                   "validation_status": "validation_status", "tumor_seq_allele1": "tumor_seq_allele1",
                   "tumor_seq_allele2": "tumor_seq_allele2",
                   "matched_norm_sample_barcode": "matched_norm_sample_barcode",
                   "tumor_alt_count": "t_alt_count", "tumor_ref_count": "t_ref_count",
                   "normal_alt_count": "n_alt_count", "normal_ref_count": "n_ref_count",
                   "amino_acid_change": "hgvsp_short"}
EVENT_PICKED = {"tumor_seq_allele": "tumor_seq_allele1", "ncbi_build": "ncbi_build", "strand": "strand",
                "variant_type": "variant_type", "db_snp_rs": "dbsnp_rs", "db_snp_val_status": "dbsnp_val_status"}
# What publishing reads of a staged call, besides its change set.
CALL_COLUMNS = ["cancer_study_identifier", "genetic_alteration_type", "datatype", "stable_id", "tumor_sample_barcode",
                "hugo_symbol", "entrez_gene_id", "chromosome", "start_position", "end_position", "reference_allele",
                "variant_classification", *EVENT_PICKED.values(), *MUTATION_COPIED.values()]
# Largest reference-genome lookup broadcast to every task (rows).
GENOME_BROADCAST_LIMIT = 100_000
# Most studies, profiles and samples sent to every task to meet the mutation calls, which
# are many times more and would otherwise be exchanged whole for each of these joins.
PARENT_BROADCAST_LIMIT = 1_000_000


def publish_order(log: DataFrame, exclude: DataFrame | None = None, first_seq: int = 1) -> DataFrame:
    """(change_set_id, seq, finished_at) of change sets with FINISHED_STAGING.

    The log holds a few rows per upload, so numbering its change sets in one
    window is cheap at any data size.
    """
    finished = (log.where(F.col("status") == "FINISHED_STAGING")
                .groupBy("change_set_id").agg(F.min("logged_at").alias("finished_at")))
    if exclude is not None:
        finished = finished.join(exclude, "change_set_id", "left_anti")
    w = Window.orderBy("finished_at", "change_set_id")
    return finished.withColumn("seq", (F.row_number().over(w) + F.lit(first_seq - 1)).cast("int"))


def _first_by(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the columns of the row that is smallest in ``order``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_r")).select(*keys, "_r.*")


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def event_key() -> Column:
    """The key of a mutation event as one value."""
    return F.struct(*[F.col(k).cast(EVENT_KEY_TYPES.get(k, "string")).alias(k) for k in EVENT_KEY])


class PublishPlan:
    """Lazy production tables for publishing ``order``'s change sets.

    Every table DataFrame holds the new rows only, with the table's columns
    plus ``seq`` and ``change_set_id`` of the change set that adds them.
    """

    def __init__(self, staging: Staging, order: DataFrame, genes: DataFrame, genomes: DataFrame,
                 existing: dict[str, DataFrame] | None = None, import_time: datetime | None = None):
        self.st = staging
        self.order = order
        self.genes = genes
        self.genomes = genomes
        self.existing = existing or {}
        self.import_time = import_time

    # ---------------------------------------------------------------- helpers
    def _seq(self, df: DataFrame) -> DataFrame:
        return df.join(self.order.select("change_set_id", "seq"), "change_set_id")

    def _with_cs(self, df: DataFrame) -> DataFrame:
        return df.join(self.order.select("seq", "change_set_id"), "seq")

    def _old(self, table: str) -> DataFrame | None:
        return self.existing.get(table)

    def _all(self, table: str, cols: list[str]) -> DataFrame:
        """New rows plus existing ones (at seq 0) of a table, restricted to ``cols``."""
        new = getattr(self, table).select(*cols, "seq")
        old = self._old(table)
        if old is None:
            return new
        return old.select(*cols, F.lit(0).alias("seq")).unionByName(new)

    def _not_published(self, df: DataFrame, table: str, keys: list[str], null_safe: bool = False) -> DataFrame:
        old = self._old(table)
        if old is None:
            return df
        old = old.select(*keys)
        if null_safe:
            return df.join(old, _null_safe(df, old, keys), "left_anti")
        return df.join(old, keys, "left_anti")

    def _ids(self, df: DataFrame, table: str, id_col: str, order: list[str]) -> DataFrame:
        return assign_ids(df, ["seq", *order], id_col, max_id(self._old(table), id_col))

    # ---------------------------------------------------------------- studies
    @cached_property
    def studies_lookup(self) -> DataFrame:
        return bounded_broadcast(self._all("cancer_study", ["cancer_study_identifier", "cancer_study_id"])
                                 .withColumnRenamed("seq", "study_seq"), PARENT_BROADCAST_LIMIT)

    def with_study(self, df: DataFrame) -> DataFrame:
        """Rows (with seq and cancer_study_identifier) whose study is published by their seq."""
        return (df.join(self.studies_lookup, "cancer_study_identifier")
                .where(F.col("study_seq") <= F.col("seq")).drop("study_seq"))

    @cached_property
    def type_of_cancer(self) -> DataFrame:
        ct = self._seq(self.st.cancer_types())
        ct = self._not_published(ct.withColumnRenamed("type_of_cancer", "type_of_cancer_id"), "type_of_cancer",
                                 ["type_of_cancer_id"])
        first = ct.groupBy(F.col("type_of_cancer_id").alias("_t")).agg(F.min("seq").alias("_first"))
        ct = ct.join(first, ct["type_of_cancer_id"] == first["_t"]).where(F.col("seq") == F.col("_first"))
        return ct.select("type_of_cancer_id", "name", "dedicated_color", "short_name",
                         F.col("parent_type_of_cancer").alias("parent"), "seq", "change_set_id")

    @cached_property
    def cancer_study(self) -> DataFrame:
        m = self._seq(self.st.manifest.where(F.map_contains_key("other", "type_of_cancer")))
        first = _first_by(m, ["cancer_study_identifier"], ["seq", "meta_path"], ["seq", "meta_path", "other"])
        first = self._not_published(first, "cancer_study", ["cancer_study_identifier"])
        genomes = bounded_broadcast(
            self.genomes.select(F.col("name").alias("_genome"),
                                F.col("reference_genome_id").cast("long").alias("reference_genome_id")),
            GENOME_BROADCAST_LIMIT)
        first = first.join(genomes, F.col("other").getItem("reference_genome") == F.col("_genome"), "left")
        ids = self._ids(first, "cancer_study", "cancer_study_id", ["cancer_study_identifier"])
        when = F.lit(self.import_time).cast("timestamp") if self.import_time else F.current_timestamp()
        o = F.col("other")
        return self._with_cs(ids.select(
            "cancer_study_id", "cancer_study_identifier",
            F.coalesce(o.getItem("type_of_cancer"), F.lit("")).alias("type_of_cancer_id"),
            *[F.coalesce(o.getItem(k), F.lit("")).alias(k) for k in ("name", "description")],
            F.lit(0).alias("public"),
            *[F.coalesce(o.getItem(k), F.lit("")).alias(k) for k in ("pmid", "groups", "citation")],
            F.lit(1).alias("status"), when.alias("import_date"), "reference_genome_id", "seq"))

    # ---------------------------------------------------------------- patients
    @cached_property
    def patient_values_resolved(self) -> DataFrame:
        return self.with_study(self._seq(self.st.patient_attribute_values()))

    @cached_property
    def patient(self) -> DataFrame:
        v = self.patient_values_resolved
        cand = v.groupBy("cancer_study_id", F.col("patient_id").alias("stable_id")).agg(F.min("seq").alias("seq"))
        cand = self._not_published(cand, "patient", ["cancer_study_id", "stable_id"])
        ids = self._ids(cand, "patient", "internal_id", ["cancer_study_id", "stable_id"])
        return self._with_cs(ids.select("internal_id", "stable_id", "cancer_study_id", "seq"))

    @cached_property
    def patients_lookup(self) -> DataFrame:
        return (self._all("patient", ["internal_id", "stable_id", "cancer_study_id"])
                .select("cancer_study_id", F.col("stable_id").alias("patient_id"),
                        F.col("internal_id").alias("patient_internal_id"), F.col("seq").alias("patient_seq")))

    def with_patient(self, df: DataFrame) -> DataFrame:
        return (df.join(self.patients_lookup, ["cancer_study_id", "patient_id"])
                .where(F.col("patient_seq") <= F.col("seq")).drop("patient_seq"))

    def _attribute_meta(self, defs: DataFrame, patient_attribute: int) -> DataFrame:
        d = self.with_study(self._seq(defs))
        first = _first_by(d, ["cancer_study_id", "attribute"], ["seq", "meta_path"],
                          ["seq", "name", "description", "type", "priority"])
        first = first.withColumn("patient_attribute", F.lit(patient_attribute))
        first = first.withColumnRenamed("attribute", "attr_id")
        first = self._not_published(first, "clinical_attribute_meta",
                                    ["cancer_study_id", "patient_attribute", "attr_id"])
        return self._with_cs(first.select(
            "attr_id", F.col("name").alias("display_name"), "description", F.col("type").alias("datatype"),
            "patient_attribute", "priority", "cancer_study_id", "seq"))

    @cached_property
    def patient_attribute_meta(self) -> DataFrame:
        return self._attribute_meta(self.st.patient_attribute_definitions(), 1)

    @cached_property
    def sample_attribute_meta(self) -> DataFrame:
        return self._attribute_meta(self.st.sample_attribute_definitions(), 0)

    @cached_property
    def clinical_attribute_meta(self) -> DataFrame:
        return self.patient_attribute_meta.unionByName(self.sample_attribute_meta)

    def _values(self, rows: DataFrame, table: str) -> DataFrame:
        """First change set's distinct values per (internal_id, attr_id)."""
        triples = (rows.groupBy("internal_id", F.col("attribute").alias("attr_id"),
                                F.col("value").alias("attr_value"))
                   .agg(F.min("seq").alias("seq")))
        triples = self._not_published(triples, table, ["internal_id", "attr_id"])
        first = F.min("seq").over(Window.partitionBy("internal_id", "attr_id"))
        kept = triples.withColumn("_first", first).where(F.col("seq") == F.col("_first")).drop("_first")
        return self._with_cs(kept.select("internal_id", "attr_id", "attr_value", "seq"))

    @cached_property
    def clinical_patient(self) -> DataFrame:
        v = self.with_patient(self.patient_values_resolved).withColumnRenamed("patient_internal_id", "internal_id")
        return self._values(v, "clinical_patient")

    # ---------------------------------------------------------------- samples
    @cached_property
    def sample_values_resolved(self) -> DataFrame:
        """Sample values whose study and patient are published by their seq."""
        return self.with_patient(self.with_study(self._seq(self.st.sample_attribute_values())))

    @cached_property
    def sample(self) -> DataFrame:
        v = self.sample_values_resolved
        is_type = F.col("attribute") == "SAMPLE_TYPE"
        pick = F.min(F.struct(F.col("seq"), F.when(is_type, 0).otherwise(1).alias("_nt"),
                              F.when(is_type, F.col("value")).alias("_type")))
        cand = (v.groupBy(F.col("patient_internal_id").alias("patient_id"), F.col("sample_id").alias("stable_id"))
                .agg(pick.alias("_p"))
                .select("patient_id", "stable_id", F.col("_p.seq").alias("seq"),
                        F.col("_p._type").alias("sample_type")))
        cand = self._not_published(cand, "sample", ["patient_id", "stable_id"])
        ids = self._ids(cand, "sample", "internal_id", ["patient_id", "stable_id"])
        return self._with_cs(ids.select("internal_id", "stable_id", "sample_type", "patient_id", "seq"))

    @cached_property
    def samples_lookup(self) -> DataFrame:
        """(cancer_study_id, sample stable id) -> sample internal id and its seq."""
        s = self._all("sample", ["internal_id", "stable_id", "patient_id"])
        p = self._all("patient", ["internal_id", "cancer_study_id"]).select(
            F.col("internal_id").alias("patient_id"), "cancer_study_id")
        return bounded_broadcast(s.join(p, "patient_id").select(
            "cancer_study_id", F.col("stable_id").alias("sample_stable_id"),
            F.col("internal_id").alias("sample_internal_id"), F.col("seq").alias("sample_seq")),
            PARENT_BROADCAST_LIMIT)

    @cached_property
    def clinical_sample(self) -> DataFrame:
        v = self.sample_values_resolved
        s = self._all("sample", ["internal_id", "stable_id", "patient_id"]).select(
            F.col("patient_id").alias("patient_internal_id"), F.col("stable_id").alias("sample_id"),
            F.col("internal_id").alias("sample_internal_id"), F.col("seq").alias("sample_seq"))
        v = (v.join(s, ["patient_internal_id", "sample_id"]).where(F.col("sample_seq") <= F.col("seq"))
             .withColumnRenamed("sample_internal_id", "internal_id"))
        return self._values(v, "clinical_sample")

    # ---------------------------------------------------------------- profiles
    @cached_property
    def genetic_profile(self) -> DataFrame:
        o = F.col("other")
        m = self.st.manifest.where(
            (F.col("genetic_alteration_type") != "") & (F.col("datatype") != "") & (F.col("stable_id") != "")
            & F.map_contains_key("other", "profile_name")
            & ~F.col("genetic_alteration_type").isin("CLINICAL", "CANCER_TYPE"))
        m = self.with_study(self._seq(m))
        first = _first_by(m, ["cancer_study_id", "stable_id"], ["seq", "meta_path"],
                          ["seq", "genetic_alteration_type", "datatype", "other"])
        first = self._not_published(first, "genetic_profile", ["cancer_study_id", "stable_id"])
        ids = self._ids(first, "genetic_profile", "genetic_profile_id", ["cancer_study_id", "stable_id"])
        return self._with_cs(ids.select(
            "genetic_profile_id", "stable_id", "cancer_study_id", "genetic_alteration_type",
            F.coalesce(o.getItem("generic_assay_type"), F.lit("")).alias("generic_assay_type"), "datatype",
            o.getItem("profile_name").alias("name"),
            F.coalesce(o.getItem("description"), F.lit("")).alias("description"),
            F.when(o.getItem("show_profile_in_analysis_tab") == "true", 1).otherwise(0)
            .alias("show_profile_in_analysis_tab"),
            *[F.coalesce(o.getItem(k), F.lit("")).alias(k) for k in ("pivot_threshold", "sort_order",
                                                                      "patient_level")],
            "seq"))

    # ---------------------------------------------------------------- mutations
    @cached_property
    def calls_staged(self) -> DataFrame:
        """Staged calls of change sets being published, with seq.

        Written once, by columns, to the shared scratch folder: events, mutations
        and the dropped-row report all read some of it, and the MAF table is
        the largest input, so it is scanned and typed a single time.
        """
        calls = self._seq(self.st.mutation_calls())
        wanted = set(CALL_COLUMNS)
        return stored(calls.select("change_set_id", "seq", *(c for c in calls.columns if c in wanted)), "calls")

    @cached_property
    def calls_with_sample(self) -> DataFrame:
        """Calls whose barcode is a sample, published by their seq, of a patient of their study."""
        c = self.with_study(self.calls_staged)
        samples = self.samples_lookup.withColumnRenamed("sample_stable_id", "tumor_sample_barcode")
        c = c.join(samples, ["cancer_study_id", "tumor_sample_barcode"])
        return c.where(F.col("sample_seq") <= F.col("seq")).drop("sample_seq")

    @cached_property
    def calls_resolved(self) -> DataFrame:
        """One row per (call, sample, catalogue gene match) with the event key columns."""
        c = resolve_genes(self.calls_with_sample, self.genes)
        return c.select("*", F.col("gene_id").alias("event_gene"), F.col("chromosome").alias("chr"),
                        F.col("variant_classification").alias("mutation_type"))

    def _new_events(self, picked: dict[str, str]) -> DataFrame:
        """Events not yet published, with their ids and the ``picked`` columns of their calls."""
        c = self.calls_resolved.withColumn("entrez_gene_id", F.col("event_gene"))
        if "dbsnp_val_status" not in c.columns:
            c = c.withColumn("dbsnp_val_status", F.lit(None).cast("string"))
        aggs = [F.min("seq").alias("seq")]
        for out, src in picked.items():
            aggs.append(F.min(F.struct(F.col("seq"), F.col(src).isNull(), F.col(src).alias("v")))
                        .getField("v").alias(out))
        ev = c.groupBy(*EVENT_KEY).agg(*aggs)
        ev = self._not_published(ev, "mutation_event", EVENT_KEY, null_safe=True)
        return self._ids(ev, "mutation_event", "mutation_event_id", EVENT_KEY)

    @cached_property
    def event_ids(self) -> DataFrame:
        """Ids and keys of new events: of the event table if that is made already, else without its other columns."""
        return self.__dict__["mutation_event"] if "mutation_event" in self.__dict__ else self._new_events({})

    @cached_property
    def mutation_event(self) -> DataFrame:
        return self._with_cs(self._new_events(EVENT_PICKED).select(
            "mutation_event_id", "entrez_gene_id", "chr", "start_position", "end_position", "reference_allele",
            "tumor_seq_allele", F.lit("MUTATED").alias("protein_change"), "mutation_type", "ncbi_build",
            "strand", "variant_type", "db_snp_rs", "db_snp_val_status", F.lit(1).alias("canonical_transcript"),
            F.lit("").alias("keyword"), "seq"))

    @cached_property
    def profiles_lookup(self) -> DataFrame:
        return bounded_broadcast(self._all("genetic_profile", [
            "genetic_profile_id", "cancer_study_id", "genetic_alteration_type", "datatype", "stable_id"])
            .withColumnRenamed("seq", "profile_seq"), PARENT_BROADCAST_LIMIT)

    @cached_property
    def calls_with_event(self) -> DataFrame:
        """Resolved calls with their profile and event; equal ``event_key`` structs also agree on NULLs.

        Profiles are few and found first, so that only their ids are exchanged with the calls.
        Rows are sorted by the key's hash first, which is quicker to compare.
        """
        p = self.profiles_lookup.select(
            "genetic_profile_id", F.col("cancer_study_id").alias("_p_study"),
            F.col("genetic_alteration_type").alias("_p_type"), F.col("datatype").alias("_p_datatype"),
            F.col("stable_id").alias("_p_stable"), "profile_seq")
        c = self.calls_resolved.join(p, (F.col("cancer_study_id") == F.col("_p_study"))
                                     & (F.col("genetic_alteration_type") == F.col("_p_type"))
                                     & (F.col("datatype") == F.col("_p_datatype")) & (F.col("stable_id") == F.col("_p_stable")))
        c = c.where(F.col("profile_seq") <= F.col("seq")).withColumn("entrez_gene_id", F.col("event_gene"))
        ev, old = self.event_ids.select("mutation_event_id", *EVENT_KEY), self._old("mutation_event")
        if old is not None:
            ev = old.select(ev.columns).unionByName(ev)
        keyed = lambda rows: (rows.withColumn("event_key", event_key())
                              .withColumn("event_hash", F.xxhash64("event_key")))
        return keyed(c).join(keyed(ev).select("event_hash", "event_key", "mutation_event_id"), ["event_hash", "event_key"])

    @cached_property
    def mutation(self) -> DataFrame:
        c = self.calls_with_event.select(
            "cancer_study_id", "mutation_event_id", "genetic_profile_id", F.col("sample_internal_id").alias("sample_id"),
            F.col("event_gene").alias("entrez_gene_id"),
            *[F.col(src).alias(out) for out, src in MUTATION_COPIED.items()], "seq", "event_hash", "event_key")
        c = self._not_published(c, "mutation", ["mutation_event_id", "genetic_profile_id", "sample_id"])
        # Named with its key, an event's calls are still together from the join and not exchanged again.
        first = F.min("seq").over(Window.partitionBy("event_hash", "event_key", "mutation_event_id",
                                                     "genetic_profile_id", "sample_id"))
        kept = (c.withColumn("_first", first).where(F.col("seq") == F.col("_first"))
                .drop("_first", "event_hash", "event_key"))
        return self._with_cs(kept)

    # ---------------------------------------------------------------- reports
    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dropped_rows(self) -> DataFrame:
        """Staged rows left out for lack of a parent, per change set and first failing reason."""
        key = ["meta_path", "line_no"]
        pv = self._seq(self.st.patient_attribute_values())
        no_study = pv.join(self.patient_values_resolved.select(*key, "attribute"), [*key, "attribute"],
                           "left_anti").groupBy("change_set_id").count() \
            .withColumn("reason", F.lit("patient_value_no_study"))
        sv = self._seq(self.st.sample_attribute_values())
        no_patient = sv.join(self.sample_values_resolved.select(*key, "attribute"), [*key, "attribute"],
                             "left_anti").groupBy("change_set_id").count() \
            .withColumn("reason", F.lit("sample_value_no_patient"))
        found = self.calls_found()
        no_sample = found.select("change_set_id", (F.col("calls") - F.col("with_sample")).alias("count"),
                                 F.lit("mutation_no_sample").alias("reason"))
        no_profile = found.select("change_set_id", (F.col("with_sample") - F.col("with_profile")).alias("count"),
                                  F.lit("mutation_no_profile").alias("reason"))
        out = no_study.unionByName(no_patient).unionByName(no_sample).unionByName(no_profile)
        return out.select("change_set_id", "reason", F.col("count").cast("long").alias("dropped")) \
            .where(F.col("dropped") > 0)

    def calls_found(self) -> DataFrame:
        """Per change set, its staged calls, those with a sample, and those that also find a profile.

        Calls are looked up where they lie and only their numbers are exchanged.
        """
        calls = self.calls_staged
        s = self.samples_lookup.withColumnRenamed("cancer_study_id", "_study")
        with_study = self.with_study(calls)
        with_sample = with_study.join(s, (F.col("cancer_study_id") == F.col("_study"))
                                      & (F.col("tumor_sample_barcode") == F.col("sample_stable_id"))
                                      & (F.col("sample_seq") <= F.col("seq")), "left_semi")
        p = self.profiles_lookup.select(
            F.col("cancer_study_id").alias("_p_study"), F.col("genetic_alteration_type").alias("_p_type"),
            F.col("datatype").alias("_p_datatype"), F.col("stable_id").alias("_p_stable"), "profile_seq")
        with_profile = with_sample.join(p, (F.col("cancer_study_id") == F.col("_p_study"))
                                        & (F.col("genetic_alteration_type") == F.col("_p_type"))
                                        & (F.col("datatype") == F.col("_p_datatype"))
                                        & (F.col("stable_id") == F.col("_p_stable"))
                                        & (F.col("profile_seq") <= F.col("seq")), "left_semi")
        count = lambda rows, name: rows.groupBy("change_set_id").agg(F.count("*").alias(name))
        return (count(calls, "calls").join(count(with_sample, "with_sample"), "change_set_id", "left")
                .join(count(with_profile, "with_profile"), "change_set_id", "left")
                .na.fill(0, ["with_sample", "with_profile"]))

    def report(self) -> DataFrame:
        """One row per (change set, table) with the rows it adds (possibly 0) and its seq."""
        counts = None
        for t in TABLES:
            c = self.table(t).groupBy("change_set_id").count().withColumn("table", F.lit(t))
            counts = c if counts is None else counts.unionByName(c)
        grid = self.order.select("change_set_id", "seq",
                                 F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table"))
        return (grid.join(counts, ["change_set_id", "table"], "left")
                .select("change_set_id", F.col("seq").cast("int").alias("seq"), "table",
                        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows_added")))

    # ---------------------------------------------------------------- structural variants
    @cached_property
    def structural_variant(self) -> DataFrame:
        """Staged structural variants of published samples, keyed by the sample's integer id."""
        sv = self.with_study(self._seq(self.st.structural_variants()))
        samples = self.samples_lookup.withColumnRenamed("sample_stable_id", "sample_id")
        sv = sv.join(samples, ["cancer_study_id", "sample_id"]).where(F.col("sample_seq") <= F.col("seq"))
        return sv.select(
            F.col("sample_internal_id").alias("sample_id"), "sv_status", "site1_entrez_gene_id",
            "site1_chromosome", "site1_position", "site2_entrez_gene_id", "site2_chromosome", "site2_position",
            "ncbi_build", "event_info", "dna_support", "rna_support", F.lit(None).cast("string").alias("annotation"),
            "seq", "change_set_id")
