"""Record binding, input checks and rejected cells on small made-up files."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studyload.operators.records import bind_records, header_collision
from studyload.plans import stage_queries
from studyload.plans.loads import Staging
from studyload.sources.tables import StudyInputs
from tests.golden import CS1, T, demo_study, staged_log, write_area


def test_bind_records_renames_and_other(spark):
    df = spark.createDataFrame([(["rank", "gene", "N", "n", "Extra.Col"], ["1", "GA", "4", "900", "NA"])],
                               "header array<string>, cells array<string>")
    cols = {"rank": "bigint", "gene": "string", "n": "bigint", "n_total": "bigint"}
    out = bind_records(df, cols, renames={"N": "n_total"}).collect()[0]
    assert (out.raw_rank, out.raw_n, out.raw_n_total) == ("1", "900", "4")
    assert out.other == {"Extra.Col": ""} and not out.ragged
    plain = df.select(header_collision("header").alias("c")).collect()[0]
    assert plain.c == "n"


def first_repeat(names):
    seen, norm = set(), [n.lower().replace(".", "_") for n in names]
    for n in norm:
        if n in seen:
            return n
        seen.add(n)
    return None


@settings(max_examples=8, deadline=None)
@given(headers=st.lists(st.lists(st.sampled_from(["a", "A", "b", "B.c", "b_c", "b_C", "n", "N", "", "x.y"]),
                                 max_size=12), min_size=1, max_size=10))
def test_header_collision_equals_first_repeat(spark, headers):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, header array<string>")
    got = {r.i: r.c for r in df.select("i", header_collision(F.col("header")).alias("c")).collect()}
    assert got == {i: first_repeat(h) for i, h in enumerate(headers)}


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    """A study with bad cells, ragged lines, a short clinical header and an unknown pair (made up)."""
    root = str(tmp_path_factory.mktemp("dirty"))
    meta, lines, maf = demo_study("drop/aaaaaaaa", "demo", CS1, calls=[
        ("GA", "1", "1", "100", "Missense", "C", "C", "T", "S1", "p.A1V", "12x"),
    ])
    base = "drop/aaaaaaaa/demo"
    meta += [
        (f"{base}/meta_cna.txt", CS1, "cancer_study_identifier: demo\ngenetic_alteration_type: COPY_NUMBER_ALTERATION\n"
                                      "datatype: DISCRETE\nstable_id: cna\ndata_filename: cna.tsv\n"),
        (f"{base}/meta_timeline.txt", CS1, "cancer_study_identifier: demo\ngenetic_alteration_type: CLINICAL\n"
                                           "datatype: TIMELINE\ndata_filename: timeline.tsv\n"),
        (f"{base}/meta_mutsig.txt", CS1, "cancer_study_identifier: demo\ngenetic_alteration_type: MUTSIG\n"
                                         "datatype: Q-VALUE\ndata_filename: mutsig.tsv\n"),
        (f"{base}/meta_odd.txt", CS1, "cancer_study_identifier: demo\ngenetic_alteration_type: MRNA_EXPRESSION\n"
                                      "datatype: DISCRETE\ndata_filename: odd.tsv\n"),
        (f"{base}/meta_seg.txt", CS1, "cancer_study_identifier: demo\ngenetic_alteration_type: COPY_NUMBER_ALTERATION\n"
                                      "datatype: SEG\ndata_filename: seg.tsv\n"),
        (f"{base}/meta_gone.txt", CS1, "cancer_study_identifier: demo\ngenetic_alteration_type: MUTSIG\n"
                                       "datatype: Q-VALUE\ndata_filename: gone.tsv\n"),
    ]
    files = {
        "cna.tsv": [f"Hugo_Symbol{T}Entrez_Gene_Id{T}S1{T}S2{T}S3", f"GA{T}x1{T}-2{T}abc{T}3", f"GB{T}2{T}{T}NA{T}2"],
        "timeline.tsv": [f"PATIENT_ID{T}START_DATE{T}STOP_DATE{T}EVENT_TYPE{T}AGENT",
                         f"P1{T}-5{T}NA{T}TREATMENT{T}x", f"P1{T}1{T}2", f"{T}3{T}4{T}STATUS{T}y"],
        "mutsig.tsv": [f"rank{T}gene{T}N{T}n{T}p{T}q", f"1{T}GA{T}4{T}900{T}0.001{T}0.02"],
        "seg.tsv": [f"ID{T}chrom{T}loc.start{T}loc.end{T}num.mark{T}seg.mean", f"S1{T}X{T}10{T}3000000000{T}12{T}-0.5",
                    f"S1{T}chr1{T}0{T}1000{T}3{T}0.1", f"S1{T}1{T}50{T}40{T}NA{T}0.9", f"{T}1{T}1{T}2{T}1{T}1"],
    }
    lines += [(f"{base}/{name}", i + 1, text) for name, rows in files.items() for i, text in enumerate(rows)]
    write_area(spark, root, [(meta, lines, maf)], staged_log(CS1))
    return Staging(StudyInputs(spark, root))


def test_rejected_cells(dirty):
    got = {(os.path.basename(r.file_path), r.line_no, r.column, r.value, r.rule) for r in dirty.rejects().collect()}
    assert ("cna.tsv", 2, "entrez_gene_id", "x1", "bad_number") in got
    assert ("cna.tsv", 2, "value", "abc", "bad_number") in got
    assert ("cna.tsv", 2, "value", "3", "out_of_range") in got
    assert ("cna.tsv", 3, "value", "", "missing_required") in got
    assert ("timeline.tsv", 3, "", "3", "ragged") in got
    assert ("timeline.tsv", 4, "patient_id", "", "missing_required") in got
    assert ("mut.tsv", 3, "t_alt_count", "12x", "bad_number") in got
    assert not any(name == "mutsig.tsv" for name, *_ in got)


def test_loads_leave_out_rejected_rows(dirty):
    cna = sorted((r.hugo_symbol, r.sample_id, r.value, r.entrez_gene_id) for r in dirty.cna_discrete().collect())
    assert cna == [("GA", "S1", -2, None), ("GB", "S3", 2, 2)]
    tl = [(r.patient_id, r.start_date, r.stop_date, r.other) for r in dirty.timeline_events().collect()]
    assert tl == [("P1", -5, None, {"AGENT": "x"})]
    assert dirty.mutsig_genes().count() == 0
    calls = dirty.mutation_calls().collect()
    assert len(calls) == 1 and calls[0].t_alt_count is None


def test_segments_and_fraction_altered(dirty):
    segs = sorted((r.id, r.chrom, r.loc_start, r.loc_end, r.num_mark) for r in dirty.cna_segments().collect())
    assert segs == [("S1", "1", 50, 40, None), ("S1", "X", 10, 3000000000, 12), ("S1", "chr1", 0, 1000, 3)]
    from studyload.plans import analysis
    from pyspark.sql import functions as F
    spark = dirty.inputs.spark
    frac = analysis.fraction_genome_altered(spark, dirty.inputs.root).collect()
    assert [(r.id, r.measured, r.altered) for r in frac] == [("S1", 2999999990 + 1000, 2999999990)]


EXTRA_ROUTES = [("DRIVER_ANNOTATION", "DRIVER", "driver_annotations"),
                ("RESOURCES", "DEFINITION", "resource_definition"),
                ("RESOURCES", "PATIENT", "resource_patient"),
                ("RESOURCES", "SAMPLE", "resource_sample")]


@pytest.fixture(scope="module")
def annotated(spark, tmp_path_factory):
    """A study with driver annotation and resource files under extra routes (made up)."""
    root = str(tmp_path_factory.mktemp("annotated"))
    meta, lines, maf = demo_study("drop/bbbbbbbb", "demo", CS1)
    base = "drop/bbbbbbbb/demo"
    kinds = {"driver": ("DRIVER_ANNOTATION", "DRIVER"), "res_def": ("RESOURCES", "DEFINITION"),
             "res_patient": ("RESOURCES", "PATIENT"), "res_sample": ("RESOURCES", "SAMPLE")}
    for name, (gat, dtype) in kinds.items():
        meta.append((f"{base}/meta_{name}.txt", CS1, f"cancer_study_identifier: demo\ngenetic_alteration_type: "
                                                     f"{gat}\ndatatype: {dtype}\ndata_filename: {name}.tsv\n"))
    files = {
        "driver.tsv": [f"Hugo_Symbol{T}Entrez_Gene_Id{T}SAMPLE_ID{T}cbp_driver{T}cbp_driver_annotation{T}"
                       f"cbp_driver_tiers{T}cbp_driver_tiers_annotation{T}Source",
                       f"GA{T}1{T}S1{T}Putative_Driver{T}hotspot{T}Tier 1{T}known{T}lab",
                       f"GB{T}x{T}S2{T}Putative_Passenger{T}{T}{T}{T}lab",
                       f"GB{T}2{T}{T}Putative_Driver{T}{T}{T}{T}lab",
                       f"GB{T}2{T}S3"],
        "res_def.tsv": [f"RESOURCE_ID{T}DISPLAY_NAME{T}RESOURCE_TYPE{T}DESCRIPTION{T}OPEN_BY_DEFAULT{T}PRIORITY",
                        f"PATH{T}Pathology slide{T}SAMPLE{T}H&E image{T}1{T}2",
                        f"{T}No id{T}SAMPLE{T}{T}0{T}1"],
        "res_patient.tsv": [f"PATIENT_ID{T}RESOURCE_ID{T}URL", f"P1{T}PATH{T}https://example.org/p1"],
        "res_sample.tsv": [f"PATIENT_ID{T}SAMPLE_ID{T}RESOURCE_ID{T}URL",
                           f"P1{T}S1{T}PATH{T}https://example.org/s1", f"P1{T}{T}PATH{T}https://example.org/x"],
    }
    lines += [(f"{base}/{name}", i + 1, text) for name, rows in files.items() for i, text in enumerate(rows)]
    write_area(spark, root, [(meta, lines, maf)], staged_log(CS1))
    return root


def test_driver_annotations_under_extra_route(spark, annotated):
    got = sorted((r.line_no, r.hugo_symbol, r.entrez_gene_id, r.sample_id, r.cbp_driver, r.cbp_driver_tiers,
                  r.other) for r in stage_queries.load_driver_annotations(spark, annotated, EXTRA_ROUTES).collect())
    assert got == [(2, "GA", 1, "S1", "Putative_Driver", "Tier 1", {"Source": "lab"}),
                   (3, "GB", None, "S2", "Putative_Passenger", "", {"Source": "lab"})]
    assert stage_queries.load_driver_annotations(spark, annotated).count() == 0


def test_resources_under_extra_route(spark, annotated):
    got = sorted((r.level, r.resource_id, r.display_name, r.open_by_default, r.priority, r.patient_id,
                  r.sample_id, r.url) for r in stage_queries.load_resources(spark, annotated, EXTRA_ROUTES).collect())
    assert got == [("definition", "PATH", "Pathology slide", 1, 2, None, None, None),
                   ("patient", "PATH", None, None, None, "P1", None, "https://example.org/p1"),
                   ("sample", "PATH", None, None, None, "P1", "S1", "https://example.org/s1")]


def test_annex_files_are_staged(spark, tmp_path):
    """A made-up study whose driver annotations and resources come in the annex."""
    root, base = str(tmp_path), "drop/bbbbbbbb/demo"
    write_area(spark, root, [demo_study("drop/bbbbbbbb", "demo", CS1)], staged_log(CS1))
    files = {
        ("DRIVER_ANNOTATION", "DRIVER_ANNOTATION"): [
            f"Hugo_Symbol{T}Entrez_Gene_Id{T}SAMPLE_ID{T}Driver{T}Driver_Annotation{T}Driver_Tiers{T}Driver_Tiers_Annotation",
            f"GA{T}1{T}S1{T}Putative_Driver{T}hotspot{T}Tier 1{T}known"],
        ("RESOURCE", "DEFINITION"): [f"RESOURCE_ID{T}DISPLAY_NAME{T}RESOURCE_TYPE", f"PATH{T}Slide{T}SAMPLE"],
        ("RESOURCE", "STUDY"): [f"RESOURCE_ID{T}URL", f"PATH{T}https://example.org/s"],
        ("RESOURCE", "PATIENT"): [f"PATIENT_ID{T}RESOURCE_ID{T}URL", f"P1{T}PATH{T}https://example.org/p"],
        ("RESOURCE", "SAMPLE"): [f"PATIENT_ID{T}SAMPLE_ID{T}RESOURCE_ID{T}URL", f"P1{T}S1{T}PATH{T}https://example.org/x"],
    }
    meta = [(f"{base}/meta_{b}.txt", CS1, f"genetic_alteration_type: {a}\ndatatype: {b}\ndata_filename: {b}.txt\n") for a, b in files]
    lines = [(f"{base}/{b}.txt", i + 1, text) for (_, b), rows in files.items() for i, text in enumerate(rows)]
    spark.createDataFrame(meta, "meta_path string, change_set_id string, body string").write.parquet(f"{root}/annex_files.parquet")
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{root}/annex_lines.parquet")
    row, = stage_queries.load_driver_annotations(spark, root).collect()
    assert (row.sample_id, row.cbp_driver, row.cbp_driver_annotation, row.cbp_driver_tiers, row.cbp_driver_tiers_annotation,
            row.other) == ("S1", "Putative_Driver", "hotspot", "Tier 1", "known", {})
    assert sorted(r.level for r in stage_queries.load_resources(spark, root).collect()) == ["definition", "patient", "sample", "study"]
