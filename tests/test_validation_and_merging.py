"""Validation, the clinical table and altered genes on small made-up uploads."""

from __future__ import annotations

import datetime as dt
import os

from studyload.plans.clinical_table import merge_clinical, read_clinical_values
from studyload.plans.cohorts import altered_genes
from studyload.plans.validation import validate_uploads
from studyload.sources.tables import StudyInputs
from tests.golden import CS1, CS2, T, demo_study, write_area


def files_below(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_findings_of_a_wrong_upload(spark, tmp_path):
    call = lambda symbol, entrez, sample: (symbol, entrez, "1", "100", "Missense", "C", "C", "T", sample, "p.A1V", "12")
    wrong = demo_study("drop/aaaaaaaa", "demo", CS1, patients=[f"P1{T}old{T}yes", f"P2{T}[Not Applicable]{T}no", f"P2{T}6x{T}no"],
                       samples=[f"P1{T}S1{T}Primary{T}high", f"P9{T}S3{T}NA{T}0.5"],
                       calls=[call("GA", "NA", "S1"), call("GX", "2", "S1"), call("GX", "NA", "S7"), call("GX", "77", "S7"), call("ga", "NA", "S2")])
    meta = [(p, c, b.replace("hg19", "hg99")) for p, c, b in wrong[0]]
    right = demo_study("drop/bbbbbbbb", "other", CS2)
    root, warehouse = str(tmp_path / "in"), str(tmp_path / "wh")
    write_area(spark, root, [(meta, *wrong[1:]), right], [])
    found = {(r.change_set_id, r.cancer_study_identifier, r.rule, r.subject): r.rows
             for r in validate_uploads(StudyInputs(spark, root), warehouse).collect()}
    # A patient whose every value is missing has no staged row.
    assert found.pop((CS2, "other", "undeclared_patient", "P3")) == 2
    assert found == {(CS1, "demo", *rest): rows for *rest, rows in [
        ("undeclared_sample", "S7", 2), ("undeclared_sample", "S2", 2), ("undeclared_patient", "P9", 1),
        ("not_a_number", "AGE", 2), ("not_a_number", "PURITY", 1), ("unknown_gene", "GX", 2), ("unknown_gene", "ga", 1),
        ("unknown_genome", "hg99", 1)]}
    log = spark.read.parquet(f"{warehouse}/validation_log").groupBy("status").count().collect()
    assert {tuple(r) for r in log} == {("STARTED_VALIDATION", 2), ("FINISHED_VALIDATION", 2)}


def test_merging_writes_only_what_changes(spark, tmp_path):
    path, days = str(tmp_path / "clinical"), [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    schema = "cancer_study_identifier string, patient_id string, attribute string, value string, change_set_id string, finished_at timestamp"
    first = spark.createDataFrame([("s", f"P{i}", a, "1", "c1", days[1]) for i in range(40) for a in ("AGE", "SEX")], schema)
    assert 1 < merge_clinical(spark, path, first, parts=8) <= 8
    before = files_below(path)
    assert merge_clinical(spark, path, first, parts=8) == 0 and files_below(path) == before
    second = spark.createDataFrame([("s", "P3", "AGE", "2", "c2", days[2]), ("s", "P3", "STAGE", None, "c2", days[2]),
                                    ("s", "P4", "AGE", "old", "c0", days[0]), ("s", "P5", "AGE", "tie", "c0", days[1])], schema)
    assert merge_clinical(spark, path, second, parts=8) == 1
    assert before.items() <= files_below(path).items()
    rows = {(r.patient_id, r.attribute): (r.value, r.change_set_id) for r in read_clinical_values(spark, path).collect()}
    wanted = {(f"P{i}", a): ("1", "c1") for i in range(40) for a in ("AGE", "SEX")}
    assert rows == wanted | {("P3", "AGE"): ("2", "c2"), ("P3", "STAGE"): (None, "c2")}
    assert read_clinical_values(spark, path).count() == 81


def test_altered_genes(spark):
    study = "cancer_study_identifier string, "
    calls = [("s", "T1", "A", "p.B"), ("s", "T1", "A", "p.A"), ("s", "T1", "A", "p.A"), ("s", "T1", "A", ""), ("s", "T1", "", "p.C"),
             ("s", None, "A", "p.C"), ("s", "T2", "B", None), ("other", "T1", "A", "p.Z")]
    copies = [("s", "T1", "A", 2), ("s", "T1", "A", -2), ("s", "T1", "C", 1), ("s", "T3", "C", -2)]
    variants = [("s", "T3", "C", "D"), ("s", "T3", "E", None), ("s", "T3", "NA", "E")]
    drivers = [("s", "T1", "A", "Putative_Driver"), ("s", "T2", "B", "putative_driver"), ("s", "T9", "A", "Putative_Driver")]
    rows = altered_genes(
        spark.createDataFrame(calls, study + "tumor_sample_barcode string, hugo_symbol string, hgvsp_short string"),
        spark.createDataFrame(copies, study + "sample_id string, hugo_symbol string, value int"),
        spark.createDataFrame(variants, study + "sample_id string, site1_hugo_symbol string, site2_hugo_symbol string"),
        spark.createDataFrame(drivers, study + "sample_id string, hugo_symbol string, cbp_driver string")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == {
        ("s", "T1", "A"): (["p.A", "p.B"], True, True, False, True), ("s", "T2", "B"): ([], False, False, False, False),
        ("other", "T1", "A"): (["p.Z"], False, False, False, False), ("s", "T3", "C"): ([], False, True, True, False),
        ("s", "T3", "D"): ([], False, False, True, False), ("s", "T3", "E"): ([], False, False, True, False)}
    assert len(rows) == 6
