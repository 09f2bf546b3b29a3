"""A tiny hand-checked upload area (made up for the tests), written as the six input tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

T = "\t"
CS1 = "aaaaaaaa-0000-0000-0000-000000000001"
CS2 = "bbbbbbbb-0000-0000-0000-000000000002"

MAF_COLUMNS = ["hugo_symbol", "entrez_gene_id", "center", "ncbi_build", "chromosome", "start_position",
               "end_position", "strand", "variant_classification", "variant_type", "reference_allele",
               "tumor_seq_allele1", "tumor_seq_allele2", "dbsnp_rs", "tumor_sample_barcode",
               "matched_norm_sample_barcode", "mutation_status", "validation_status", "sequencer", "hgvsp_short",
               "t_alt_count", "t_ref_count", "n_alt_count", "n_ref_count"]


def demo_study(folder: str, study: str, cs: str, *, patients=None, samples=None, calls=None, with_types=True):
    """Metadata, data lines and calls of one study folder."""
    base = f"{folder}/{study}"
    meta = [
        (f"{base}/meta_study.txt", cs, f"cancer_study_identifier: {study}\ntype_of_cancer: brca\nname: Demo\n"
                                       "description: Pilot: two sites\nreference_genome: hg19\n"),
        (f"{base}/meta_patient.txt", cs, f"cancer_study_identifier: {study}\ngenetic_alteration_type: CLINICAL\n"
                                         "datatype: PATIENT_ATTRIBUTES\ndata_filename: patient.tsv\n"),
        (f"{base}/meta_sample.txt", cs, f"cancer_study_identifier: {study}\ngenetic_alteration_type: CLINICAL\n"
                                        "datatype: SAMPLE_ATTRIBUTES\ndata_filename: sample.tsv\n"),
        (f"{base}/meta_mut.txt", cs, f"cancer_study_identifier: {study}\ngenetic_alteration_type: MUTATION_EXTENDED\n"
                                     "datatype: MAF\nstable_id: mutations\ndata_filename: mut.tsv\n"
                                     "profile_name: Mutations\nshow_profile_in_analysis_tab: true\n"),
        (f"{base}/meta_rna.txt", cs, f"cancer_study_identifier: {study}\ngenetic_alteration_type: MRNA_EXPRESSION\n"
                                     "datatype: CONTINUOUS\nstable_id: rna\ndata_filename: rna.tsv\nprofile_name: RNA\n"),
        (f"{base}/case_lists/all.txt", cs, f"cancer_study_identifier: {study}\nstable_id: demo_all\n"
                                           f"case_list_ids: S1{T}S2{T}S3\n"),
    ]
    if with_types:
        meta.append((f"{base}/meta_types.txt", cs, "genetic_alteration_type: CANCER_TYPE\ndatatype: CANCER_TYPE\n"
                                                   "data_filename: types.tsv\n"))
    patients = patients or [f"P1{T}61{T}yes", f"P2{T}NA{T}no", f"P3{T}NA{T}[Not Available]"]
    samples = samples or [f"P1{T}S1{T}Primary{T}0.8", f"P1{T}S2{T}NA{T}0.5", f"P2{T}S3{T}Metastasis{T}NA",
                          f"P3{T}S4{T}Primary{T}0.9"]
    files = {
        "types.tsv": [f"brca{T}Breast{T}pink{T}BRCA{T}tissue"],
        "patient.tsv": [f"#Patient{T}Age{T}Smoker", f"#Identifier{T}Age in years{T}Smoking status",
                        f"#STRING{T}NUMBER{T}STRING", f"#1{T}1{T}2", f"PATIENT_ID{T}AGE{T}SMOKER", *patients],
        "sample.tsv": [f"#Patient{T}Sample{T}Type{T}Purity", f"#Identifier{T}Identifier{T}Sample type{T}Tumour purity",
                       f"#STRING{T}STRING{T}STRING{T}NUMBER", f"#1{T}1{T}1{T}2",
                       f"PATIENT_ID{T}SAMPLE_ID{T}SAMPLE_TYPE{T}PURITY", *samples],
        "rna.tsv": [f"Hugo_Symbol{T}Entrez_Gene_Id{T}S1{T}S2", f"GA{T}1{T}1.5{T}NA", f"GB{T}2{T}-0.25{T}2"],
    }
    if not with_types:
        files.pop("types.tsv")
    lines = [(f"{base}/{name}", i + 1, text) for name, rows in files.items() for i, text in enumerate(rows)]
    calls = calls if calls is not None else [
        ("GA", "1", "1", "100", "Missense", "C", "C", "T", "S1", "p.A1V", "12"),
        ("GA", "1", "1", "100", "Missense", "C", "C", "G", "S3", "p.A1G", "NA"),
        ("GB", "NA", "2", "200", "Nonsense", "G", "G", "A", "S2", "p.W2*", "7"),
        ("GA", "2", "3", "300", "Silent", "T", "T", "C", "S1", "p.L3L", "5"),
        ("GB", "2", "2", "400", "Missense", "A", "A", "T", "S4", "p.K4M", "9"),
    ]
    maf = []
    for i, (sym, entrez, chrom, pos, cls, ref, a1, a2, bc, hgvsp, alt) in enumerate(calls):
        row = dict.fromkeys(MAF_COLUMNS)
        row.update(hugo_symbol=sym, entrez_gene_id=entrez, ncbi_build="GRCh37", chromosome=chrom,
                   start_position=pos, end_position=pos, variant_classification=cls, reference_allele=ref,
                   tumor_seq_allele1=a1, tumor_seq_allele2=a2, tumor_sample_barcode=bc, hgvsp_short=hgvsp,
                   t_alt_count=alt)
        maf.append((f"{base}/mut.tsv", i + 3, *[row[c] for c in MAF_COLUMNS], None))
    return meta, lines, maf


def write_area(spark: SparkSession, root: str, studies, log):
    meta, lines, maf = [], [], []
    for m, ln, c in studies:
        meta += m
        lines += ln
        maf += c
    spark.createDataFrame(meta, "meta_path string, change_set_id string, body string") \
        .write.parquet(os.path.join(root, "meta_files.parquet"))
    spark.createDataFrame(lines, "file_path string, line_no bigint, line string") \
        .write.parquet(os.path.join(root, "data_lines.parquet"))
    maf_schema = "file_path string, line_no bigint, " + ", ".join(f"{c} string" for c in MAF_COLUMNS) + \
        ", annotation_note string"
    spark.createDataFrame(maf, maf_schema).write.parquet(os.path.join(root, "mutation_calls.parquet"))
    spark.createDataFrame(log, "change_set_id string, status string, logged_at timestamp, note string") \
        .write.parquet(os.path.join(root, "change_set_log.parquet"))
    spark.createDataFrame([(1, "GA"), (2, "GB")], "entrez_gene_id bigint, hugo_gene_symbol string") \
        .write.parquet(os.path.join(root, "gene_catalog.parquet"))
    spark.createDataFrame([(1, "hg19", "GRCh37")], "reference_genome_id bigint, name string, build_name string") \
        .write.parquet(os.path.join(root, "reference_genomes.parquet"))
    return root


def staged_log(*change_sets, start=dt.datetime(2026, 1, 1)):
    rows = []
    for i, cs in enumerate(change_sets):
        rows.append((cs, "STARTED_STAGING", start + dt.timedelta(hours=i), None))
        rows.append((cs, "FINISHED_STAGING", start + dt.timedelta(hours=i, minutes=30), None))
    return rows
