"""Reference SQL (DuckDB dialect) stating what the staging and log queries return.

These statements are written independently of the Spark plans, straight from
the definitions of each query, and are used by the test-suite to check the
Spark results on small tables. They read the input tables as views named
``meta_files``, ``data_lines``, ``mutation_calls``, ``change_set_log``,
``gene_catalog`` and ``reference_genomes``.

Shared relations are named constants holding one CTE each; ``statement``
joins the CTEs a query needs in front of its final SELECT.
"""

from __future__ import annotations

TAB = "chr(9)"
WS = "' ' || chr(9) || chr(13)"
INT_RE = "'[+-]?[0-9]+'"
DEC_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _int(x: str, t: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({x}, {INT_RE}) THEN TRY_CAST({x} AS {t}) END)"


def _dec(x: str, t: str = "FLOAT") -> str:
    return f"(CASE WHEN regexp_full_match({x}, {DEC_RE}) THEN TRY_CAST({x} AS {t}) END)"


# Every key/value line of every metadata file, in file order.
META_LINES = f"""meta_lines AS (
  SELECT meta_path, change_set_id, pos, trim(line, {WS}) AS line
  FROM (SELECT meta_path, change_set_id, unnest(string_split(body, chr(10))) AS line,
               unnest(range(1, len(string_split(body, chr(10))) + 1)) AS pos
        FROM meta_files))"""

# Properties: the last line of each key wins.
PROPERTIES = f"""properties AS (
  SELECT meta_path, key, arg_max(value, pos) AS value
  FROM (SELECT meta_path, pos, trim(split_part(line, ':', 1), {WS}) AS key,
               trim(substr(line, strpos(line, ':') + 1), {WS}) AS value
        FROM meta_lines WHERE strpos(line, ':') > 0)
  GROUP BY meta_path, key)"""

DISCOVERED = """discovered AS (
  SELECT meta_path, change_set_id,
         regexp_extract(meta_path, '^([^/]+/[^/]+/[^/]+/)', 1) AS study_folder,
         regexp_full_match(meta_path, '[^/]+/[^/]+/[^/]+/case_lists/[^/]+') AS is_case_list
  FROM meta_files
  WHERE regexp_full_match(meta_path, '[^/]+/[^/]+/[^/]+/(meta_[^/]*|case_lists/[^/]+)')
    AND meta_path IN (SELECT meta_path FROM properties))"""

# data_path: folder of the metadata file + data_filename, with '.', '..' and '//' resolved.
MANIFEST = """manifest AS (
  SELECT d.meta_path, d.change_set_id, d.is_case_list,
         coalesce(p.m['cancer_study_identifier'], '') AS cancer_study_identifier,
         coalesce(p.m['genetic_alteration_type'], '') AS genetic_alteration_type,
         coalesce(p.m['datatype'], '') AS datatype,
         coalesce(p.m['stable_id'], '') AS stable_id,
         CASE WHEN coalesce(p.m['data_filename'], '') = '' THEN ''
              ELSE array_to_string(list_reduce(
                     list_filter(string_split(regexp_extract(d.meta_path, '^(.*/)', 1) || p.m['data_filename'], '/'),
                                 lambda s: s <> '' AND s <> '.'),
                     lambda acc, s: CASE WHEN s = '..' THEN acc[:-2] ELSE list_append(acc, s) END,
                     []::VARCHAR[]), '/') END AS data_path,
         map_from_entries(list_filter(map_entries(p.m), lambda e: e.key NOT IN
             ('cancer_study_identifier', 'genetic_alteration_type', 'datatype', 'stable_id', 'data_filename'))) AS other,
         p.m AS props
  FROM discovered d JOIN (SELECT meta_path, map_from_entries(list(struct_pack(key := key, value := value))) AS m
                          FROM properties GROUP BY meta_path) p USING (meta_path))"""

ROUTE_PAIRS = [
    ("CANCER_TYPE", "CANCER_TYPE", "cancer_type"),
    ("CLINICAL", "PATIENT_ATTRIBUTES", "clinical_patient_attributes"),
    ("CLINICAL", "PATIENT_ATTRIBUTES", "clinical_patient_attributes_values"),
    ("CLINICAL", "SAMPLE_ATTRIBUTES", "clinical_sample_attributes"),
    ("CLINICAL", "SAMPLE_ATTRIBUTES", "clinical_sample_attributes_values"),
    ("CLINICAL", "TIMELINE", "clinical_timeline"),
    ("PROTEIN_LEVEL", "LOG2-VALUE", "protein_level"), ("PROTEIN_LEVEL", "Z-SCORE", "protein_level"),
    ("PROTEIN_LEVEL", "CONTINUOUS", "protein_level"),
    ("COPY_NUMBER_ALTERATION", "DISCRETE", "copy_number_alteration_discrete"),
    ("COPY_NUMBER_ALTERATION", "DISCRETE_LONG", "copy_number_alteration_discrete"),
    ("COPY_NUMBER_ALTERATION", "CONTINUOUS", "copy_number_alteration_continuous"),
    ("COPY_NUMBER_ALTERATION", "LOG2-VALUE", "copy_number_alteration_continuous"),
    ("COPY_NUMBER_ALTERATION", "SEG", "copy_number_alteration_segmented"),
    ("MRNA_EXPRESSION", "CONTINUOUS", "mrna_expression"), ("MRNA_EXPRESSION", "Z-SCORE", "mrna_expression"),
    ("METHYLATION", "CONTINUOUS", "mrna_expression"),
    ("MUTATION_EXTENDED", "MAF", "maf"), ("MUTATION_UNCALLED", "MAF", "maf"),
    ("GENE_PANEL_MATRIX", "GENE_PANEL_MATRIX", "gene_panel"),
    ("STRUCTURAL_VARIANT", "SV", "structural_variant"),
    ("GISTIC_GENES_AMP", "Q-VALUE", "gistic"), ("GISTIC_GENES_DEL", "Q-VALUE", "gistic"),
    ("MUTSIG", "Q-VALUE", "mutsig"),
    ("GENESET_SCORE", "GSVA-SCORE", "geneset"), ("GENESET_SCORE", "P-VALUE", "geneset"),
    ("GENERIC_ASSAY", "LIMIT-VALUE", "generic_assay"), ("GENERIC_ASSAY", "BINARY", "generic_assay"),
    ("GENERIC_ASSAY", "CATEGORICAL", "generic_assay"),
]
ROUTES = "route_pairs(t, d, target) AS (VALUES " + ", ".join(
    f"('{a}', '{b}', '{c}')" for a, b, c in ROUTE_PAIRS) + """),
routed AS (
  SELECT m.*, r.target FROM manifest m
  JOIN route_pairs r ON m.genetic_alteration_type = r.t AND m.datatype = r.d
  WHERE m.data_path <> '' AND m.genetic_alteration_type <> '')"""

LINES = """lines AS (
  SELECT file_path, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM data_lines),
headers AS (
  SELECT file_path, min(line_no) AS header_line_no, arg_min(text, line_no) AS header,
         count(*) FILTER (WHERE text <> '') AS content_lines
  FROM lines WHERE NOT starts_with(text, '#') GROUP BY file_path),
body AS (
  SELECT l.file_path, l.line_no, string_split(h.header, chr(9)) AS hdr, string_split(l.text, chr(9)) AS cells
  FROM lines l JOIN headers h USING (file_path)
  WHERE l.line_no > h.header_line_no AND NOT starts_with(l.text, '#') AND l.text <> '')"""

BASE = [META_LINES, PROPERTIES, DISCOVERED, MANIFEST]


def statement(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


def _matrix(target: str, extra_where: str = "") -> str:
    """Routed body lines of a target with their manifest row."""
    return (f"SELECT r.meta_path, r.change_set_id, r.genetic_alteration_type, r.datatype, r.cancer_study_identifier, "
            f"b.* FROM body b "
            f"JOIN routed r ON r.data_path = b.file_path WHERE r.target = '{target}' {extra_where}")


PARSE_META_PROPERTIES = statement([META_LINES, PROPERTIES], "SELECT meta_path, key, value FROM properties")

DISCOVER_META_FILES = statement(BASE[:3], "SELECT meta_path, change_set_id, study_folder, is_case_list FROM discovered")

BUILD_MANIFEST = statement(BASE, """SELECT meta_path, change_set_id, cancer_study_identifier, genetic_alteration_type,
       datatype, stable_id, data_path, other FROM manifest""")

ROUTE_DATA_FILES = statement(BASE + [ROUTES], "SELECT meta_path, change_set_id, data_path, target FROM routed")

SCAN_FILE_HEADERS = statement([LINES], """SELECT file_path, header_line_no, string_split(header, chr(9)) AS columns,
       len(string_split(header, chr(9)))::INTEGER AS n_columns,
       (content_lines - CASE WHEN header <> '' THEN 1 ELSE 0 END)::BIGINT AS body_lines FROM headers""")

CASE_LIST_MEMBERS = statement(BASE, f"""SELECT meta_path, cancer_study_identifier, stable_id,
       row_number() OVER (PARTITION BY meta_path ORDER BY i)::INTEGER AS position, item AS sample_id
FROM (SELECT meta_path, cancer_study_identifier, stable_id, i,
             trim(list_extract(string_split(coalesce(props['case_list_ids'], ''), chr(9)), i), {WS}) AS item
      FROM manifest, unnest(range(1, len(string_split(coalesce(props['case_list_ids'], ''), chr(9))) + 1)) t(i)
      WHERE is_case_list)
WHERE item <> ''""")

GENE_MATRIX_ROWS = lambda target, name="melted", where="": f"""{name} AS (
  SELECT m.meta_path, m.genetic_alteration_type, m.line_no, m.cancer_study_identifier, m.change_set_id,
         list_extract(m.cells, list_position(m.hdr, 'Hugo_Symbol')) AS hugo_symbol,
         list_extract(m.cells, list_position(m.hdr, 'Entrez_Gene_Id')) AS entrez_text,
         list_extract(m.hdr, i) AS sample_id, coalesce(list_extract(m.cells, i), '') AS cell, i AS position
  FROM ({_matrix(target, where)}) m,
       unnest(range(1, len(m.hdr) + 1)) t(i)
  WHERE list_contains(m.hdr, 'Hugo_Symbol')
    AND list_extract(m.hdr, i) NOT IN ('Hugo_Symbol', 'Entrez_Gene_Id'))"""

LOAD_MRNA_EXPRESSION = statement(BASE + [ROUTES, LINES, GENE_MATRIX_ROWS("mrna_expression")], f"""
SELECT meta_path, genetic_alteration_type, line_no, coalesce(hugo_symbol, '') AS hugo_symbol,
       {_int("entrez_text")} AS entrez_gene_id, sample_id, {_dec("cell")} AS value
FROM melted WHERE cell <> 'NA'""")

LOAD_CNA_CONTINUOUS = statement(BASE + [ROUTES, LINES, GENE_MATRIX_ROWS("copy_number_alteration_continuous")], f"""
SELECT meta_path, line_no, coalesce(hugo_symbol, '') AS hugo_symbol, {_int("entrez_text")} AS entrez_gene_id,
       sample_id, {_dec("cell")} AS value
FROM melted WHERE cell <> 'NA'""")

FIRST_COLUMN_ROWS = lambda target: f"""melted AS (
  SELECT m.meta_path, m.line_no, m.cancer_study_identifier, i AS position, list_extract(m.cells, 1) AS row_id,
         coalesce(list_extract(m.hdr, i), '') AS name, list_extract(m.cells, i) AS cell
  FROM ({_matrix(target)}) m,
       unnest(range(2, len(m.cells) + 1)) t(i))"""

LOAD_PROTEIN_LEVELS = statement(BASE + [ROUTES, LINES, FIRST_COLUMN_ROWS("protein_level")], f"""
SELECT meta_path, line_no, position::INTEGER AS position, row_id AS composite_element_ref, name AS sample_id,
       {_dec("cell")} AS value FROM melted WHERE cell <> 'NA'""")

LOAD_GENESET_SCORES = statement(BASE + [ROUTES, LINES, FIRST_COLUMN_ROWS("geneset")], f"""
SELECT meta_path, line_no, position::INTEGER AS position, row_id AS geneset_id, name AS sample_id,
       {_dec("cell")} AS value FROM melted""")

LOAD_GENERIC_ASSAY = statement(BASE + [ROUTES, LINES, FIRST_COLUMN_ROWS("generic_assay")], """
SELECT meta_path, line_no, position::INTEGER AS position, row_id AS entity_stable_id, name AS attribute,
       cell AS value FROM melted WHERE cell <> 'NA'""")

LOAD_GENE_PANELS = statement(BASE + [ROUTES, LINES, FIRST_COLUMN_ROWS("gene_panel")], """
SELECT meta_path, line_no, position::INTEGER AS position, row_id AS sample_id, name AS profile_id,
       cell AS panel_id FROM melted""")

GENE_PANEL_COVERAGE = statement(BASE + [ROUTES, LINES, FIRST_COLUMN_ROWS("gene_panel")], """
SELECT cancer_study_identifier, name AS profile_id, cell AS panel_id, count(DISTINCT row_id) AS samples
FROM melted GROUP BY ALL""")

LOAD_CANCER_TYPES = statement(BASE + [ROUTES, LINES], """
SELECT r.meta_path, l.line_no,
       coalesce(list_extract(string_split(l.text, chr(9)), 1), '') AS type_of_cancer,
       coalesce(list_extract(string_split(l.text, chr(9)), 2), '') AS name,
       coalesce(list_extract(string_split(l.text, chr(9)), 3), '') AS dedicated_color,
       coalesce(list_extract(string_split(l.text, chr(9)), 4), '') AS short_name,
       coalesce(list_extract(string_split(l.text, chr(9)), 5), '') AS parent_type_of_cancer
FROM lines l JOIN routed r ON r.data_path = l.file_path
WHERE r.target = 'cancer_type' AND NOT starts_with(l.text, '#') AND l.text <> ''""")

CLINICAL_VALUES = lambda target, sample, lineage=False: f"""
SELECT m.meta_path, m.line_no, {"m.change_set_id, m.cancer_study_identifier," if lineage else ""}
       coalesce(list_extract(m.cells, list_position(m.hdr, 'PATIENT_ID')), '') AS patient_id,
       {"coalesce(list_extract(m.cells, list_position(m.hdr, 'SAMPLE_ID')), '') AS sample_id," if sample else ""}
       list_extract(m.hdr, i) AS attribute, coalesce(list_extract(m.cells, i), '') AS value
FROM ({_matrix(target)}) m, unnest(range(1, len(m.hdr) + 1)) t(i)
WHERE list_contains(m.hdr, 'PATIENT_ID') AND list_extract(m.hdr, i) NOT IN ('PATIENT_ID', 'SAMPLE_ID')
  AND coalesce(list_extract(m.cells, i), '') NOT IN ('NA', '[Not Available]')"""

LOAD_PATIENT_ATTRIBUTE_VALUES = statement(BASE + [ROUTES, LINES],
                                          CLINICAL_VALUES("clinical_patient_attributes_values", False))
LOAD_SAMPLE_ATTRIBUTE_VALUES = statement(BASE + [ROUTES, LINES],
                                         CLINICAL_VALUES("clinical_sample_attributes_values", True))

DEFINITIONS = lambda target: f"""defs AS (
  SELECT r.meta_path,
         max(CASE WHEN l.line_no = 1 THEN trim(ltrim(l.text, '#'), {WS}) END) AS l1,
         max(CASE WHEN l.line_no = 2 THEN trim(ltrim(l.text, '#'), {WS}) END) AS l2,
         max(CASE WHEN l.line_no = 3 THEN trim(ltrim(l.text, '#'), {WS}) END) AS l3,
         max(CASE WHEN l.line_no = 4 THEN trim(ltrim(l.text, '#'), {WS}) END) AS l4,
         max(CASE WHEN l.line_no = 5 THEN trim(l.text, {WS}) END) AS l5
  FROM routed r JOIN lines l ON l.file_path = r.data_path
  WHERE r.target = '{target}' AND l.line_no <= 5 GROUP BY r.meta_path),
good AS (
  SELECT meta_path, string_split(l1, chr(9)) AS a1, string_split(l2, chr(9)) AS a2, string_split(l3, chr(9)) AS a3,
         string_split(l4, chr(9)) AS a4, string_split(l5, chr(9)) AS a5
  FROM defs
  WHERE coalesce(l1, '') <> '' AND coalesce(l2, '') <> '' AND coalesce(l3, '') <> '' AND coalesce(l4, '') <> ''
    AND coalesce(l5, '') <> ''
    AND len(string_split(l1, chr(9))) = len(string_split(l5, chr(9)))
    AND len(string_split(l2, chr(9))) = len(string_split(l5, chr(9)))
    AND len(string_split(l3, chr(9))) = len(string_split(l5, chr(9)))
    AND len(string_split(l4, chr(9))) = len(string_split(l5, chr(9))))"""

_DEF_SELECT = f"""
SELECT meta_path, a5[i] AS attribute, a1[i] AS name, a2[i] AS description, a3[i] AS type,
       {_int("a4[i]", "BIGINT")} AS priority
FROM good, unnest(range(1, len(a5) + 1)) t(i) WHERE a5[i] NOT IN ('PATIENT_ID', 'SAMPLE_ID')"""

LOAD_PATIENT_ATTRIBUTE_DEFINITIONS = statement(BASE + [ROUTES, LINES, DEFINITIONS("clinical_patient_attributes")],
                                               _DEF_SELECT)
LOAD_SAMPLE_ATTRIBUTE_DEFINITIONS = statement(BASE + [ROUTES, LINES, DEFINITIONS("clinical_sample_attributes")],
                                              _DEF_SELECT)


def _na_blank(x: str) -> str:
    return f"(CASE WHEN {x} = 'NA' THEN '' ELSE {x} END)"


def _record(target: str, cols: dict[str, str], required: tuple, with_type: bool = False) -> str:
    """Record-file rows: header lower-cased with '.' -> '_', 'NA' -> '', ragged lines left out."""
    norm = "list_transform(m.hdr, lambda h: replace(lower(h), '.', '_'))"
    sel = []
    for c, t in cols.items():
        raw = _na_blank(f"list_extract(m.cells, list_position({norm}, '{c}'))")
        if t in ("INTEGER", "BIGINT"):
            sel.append(f"{_int(raw, t)} AS {c}")
        elif t in ("FLOAT", "DOUBLE"):
            sel.append(f"{_dec(raw, t)} AS {c}")
        else:
            sel.append(f"{raw} AS {c}")
    req = " AND ".join(f"coalesce({_na_blank(f'list_extract(m.cells, list_position({norm}, {chr(39)}{c}{chr(39)}))')}, '') <> ''"
                       for c in required) or "TRUE"
    kind = "m.genetic_alteration_type, " if with_type else ""
    return f"""SELECT m.meta_path, {kind}m.line_no, {", ".join(sel)}
FROM ({_matrix(target)}) m
WHERE len(m.cells) = len(m.hdr) AND {req}"""



LOAD_GISTIC_PEAKS = statement(BASE + [ROUTES, LINES], _record(
    "gistic", {"chromosome": "VARCHAR", "peak_start": "BIGINT", "peak_end": "BIGINT", "genes_in_region": "VARCHAR",
               "amp": "FLOAT", "q_value": "DOUBLE"}, ("chromosome",), with_type=True))

LOAD_CNA_SEGMENTS = statement(BASE + [ROUTES, LINES], _record(
    "copy_number_alteration_segmented", {"id": "VARCHAR", "chrom": "VARCHAR", "loc_start": "BIGINT",
                                         "loc_end": "BIGINT", "num_mark": "INTEGER", "seg_mean": "FLOAT"}, ("id",)))

CHANGE_SET_STATUS = """WITH ranked AS (
  SELECT DISTINCT change_set_id, status, logged_at,
         CASE status WHEN 'STARTED_STAGING' THEN 0 WHEN 'FINISHED_STAGING' THEN 1
                     WHEN 'STARTED_PUBLISHING' THEN 2 WHEN 'FINISHED_PUBLISHING' THEN 3 END AS r
  FROM change_set_log)
SELECT change_set_id, arg_max(status, (logged_at, r)) AS status, max(logged_at) AS since,
       min(logged_at) AS first_seen
FROM ranked GROUP BY change_set_id"""

_TIMES = """times AS (
  SELECT change_set_id,
         min(logged_at) FILTER (WHERE status = 'STARTED_STAGING') AS ss,
         min(logged_at) FILTER (WHERE status = 'FINISHED_STAGING') AS fs,
         min(logged_at) FILTER (WHERE status = 'STARTED_PUBLISHING') AS sp,
         min(logged_at) FILTER (WHERE status = 'FINISHED_PUBLISHING') AS fp,
         max(logged_at) AS last_seen
  FROM change_set_log GROUP BY change_set_id)"""

CHANGE_SET_TIMINGS = statement([_TIMES], """SELECT change_set_id,
       (epoch_us(fs) - epoch_us(ss)) / 1e6 AS staging_seconds,
       (epoch_us(sp) - epoch_us(fs)) / 1e6 AS wait_seconds,
       (epoch_us(fp) - epoch_us(sp)) / 1e6 AS publishing_seconds FROM times""")

STALLED_CHANGE_SETS = statement([_TIMES], """SELECT change_set_id, problem, last_seen FROM (
  SELECT change_set_id, last_seen,
         CASE WHEN ss IS NOT NULL AND fs IS NULL THEN 'staging_unfinished'
              WHEN fs IS NOT NULL AND sp IS NULL THEN 'not_published'
              WHEN sp IS NOT NULL AND fp IS NULL THEN 'publishing_unfinished' END AS problem
  FROM times) WHERE problem IS NOT NULL""")

LATEST_CHANGE_SET_PER_STUDY = statement(BASE, """SELECT cancer_study_identifier,
       arg_max(change_set_id, (finished_at, change_set_id)) AS change_set_id, max(finished_at) AS finished_at
FROM (SELECT DISTINCT m.cancer_study_identifier, m.change_set_id, f.finished_at
      FROM manifest m JOIN (SELECT change_set_id, min(logged_at) AS finished_at FROM change_set_log
                            WHERE status = 'FINISHED_STAGING' GROUP BY change_set_id) f USING (change_set_id)
      WHERE m.cancer_study_identifier <> '')
GROUP BY cancer_study_identifier""")

RESOLVE_CALL_GENES = f"""WITH pairs AS (
  SELECT hugo_symbol, CASE WHEN entrez_gene_id IS NULL OR entrez_gene_id = 'NA' THEN '' ELSE entrez_gene_id END
         AS entrez_text, count(*) AS calls
  FROM mutation_calls GROUP BY ALL),
typed AS (SELECT *, {_int("entrez_text", "BIGINT")} AS entrez FROM pairs),
matched AS (
  SELECT t.hugo_symbol, t.entrez_text, g.entrez_gene_id,
         CASE WHEN g.entrez_gene_id IS NULL THEN 'none'
              WHEN g.entrez_gene_id = t.entrez AND g.hugo_gene_symbol = t.hugo_symbol THEN 'both'
              WHEN g.entrez_gene_id = t.entrez THEN 'id' ELSE 'symbol' END AS match_kind, t.calls
  FROM typed t LEFT JOIN gene_catalog g
    ON g.entrez_gene_id = t.entrez OR g.hugo_gene_symbol = t.hugo_symbol)
SELECT * FROM matched"""


# ---------------------------------------------------------------- record files and MAF records
def _norm_hdr() -> str:
    return "list_transform(m.hdr, lambda h: replace(lower(h), '.', '_'))"


def _cell(name: str) -> str:
    return _na_blank(f"list_extract(m.cells, list_position({_norm_hdr()}, '{name}'))")


def _other(known: list[str]) -> str:
    """Map of the header names (as written) that are not table columns to their cells."""
    names = ", ".join(f"'{k}'" for k in known)
    return (f"map_from_entries([{{'key': m.hdr[i], 'value': {_na_blank('m.cells[i]')}}} "
            f"FOR i IN range(1, len(m.hdr) + 1) "
            f"IF replace(lower(m.hdr[i]), '.', '_') NOT IN ({names}) AND list_position(m.hdr, m.hdr[i]) = i])")


def _typed(name: str, t: str) -> str:
    if t in ("INTEGER", "BIGINT", "TINYINT"):
        return _int(_cell(name), t)
    if t in ("FLOAT", "DOUBLE"):
        return _dec(_cell(name), t)
    return _cell(name)


def _records_cte(name: str, target: str, cols: dict[str, str], required: tuple, other: bool,
                 where: str = "") -> str:
    sel = ", ".join(f"{_typed(c, t)} AS {c}" for c, t in cols.items())
    req = " AND ".join(f"coalesce({_cell(c)}, '') <> ''" for c in required) or "TRUE"
    oth = f", {_other(list(cols))} AS other" if other else ""
    return f"""{name} AS (
  SELECT m.meta_path, m.change_set_id, m.cancer_study_identifier, m.genetic_alteration_type, m.line_no,
         {sel}{oth}
  FROM ({_matrix(target, where)}) m
  WHERE len(m.cells) = len(m.hdr) AND {req})"""


TIMELINE_TYPES = {"patient_id": "VARCHAR", "start_date": "BIGINT", "stop_date": "BIGINT", "event_type": "VARCHAR",
                  "sample_id": "VARCHAR", "style_shape": "VARCHAR", "style_color": "VARCHAR"}
TIMELINE = _records_cte("timeline", "clinical_timeline", TIMELINE_TYPES, ("patient_id",), True)

SV_TYPES = {
    "sample_id": "VARCHAR", "sv_status": "VARCHAR", "site1_hugo_symbol": "VARCHAR",
    "site1_ensembl_transcript_id": "VARCHAR", "site1_entrez_gene_id": "INTEGER", "site1_region_number": "BIGINT",
    "site1_region": "VARCHAR", "site1_chromosome": "VARCHAR", "site1_contig": "VARCHAR", "site1_position": "BIGINT",
    "site1_description": "VARCHAR", "site2_hugo_symbol": "VARCHAR", "site2_ensembl_transcript_id": "VARCHAR",
    "site2_entrez_gene_id": "INTEGER", "site2_region_number": "BIGINT", "site2_region": "VARCHAR",
    "site2_chromosome": "VARCHAR", "site2_contig": "VARCHAR", "site2_position": "BIGINT",
    "site2_description": "VARCHAR", "site2_effect_on_frame": "VARCHAR", "ncbi_build": "VARCHAR", "class": "VARCHAR",
    "tumor_split_read_count": "BIGINT", "tumor_paired_end_read_count": "BIGINT", "event_info": "VARCHAR",
    "connection_type": "VARCHAR", "breakpoint_type": "VARCHAR", "annotation": "VARCHAR", "dna_support": "VARCHAR",
    "rna_support": "VARCHAR", "sv_length": "BIGINT", "normal_read_count": "BIGINT", "tumor_read_count": "BIGINT",
    "normal_variant_count": "BIGINT", "tumor_variant_count": "BIGINT", "normal_paired_end_read_count": "BIGINT",
    "normal_split_read_count": "BIGINT", "comments": "VARCHAR",
}
SV = _records_cte("sv", "structural_variant", SV_TYPES, ("sample_id", "sv_status", "ncbi_build"), True)

MUTSIG_TYPES = {"rank": "BIGINT", "gene": "VARCHAR", "n": "BIGINT", "n_total": "BIGINT", "p": "DOUBLE",
                "q": "DOUBLE"}
MUTSIG = _records_cte("mutsig", "mutsig", MUTSIG_TYPES, ("rank", "gene"), False,
                      "AND len(list_distinct(list_transform(b.hdr, lambda h: replace(lower(h), '.', '_'))))"
                      " = len(b.hdr)")

SEGMENT_TYPES = {"id": "VARCHAR", "chrom": "VARCHAR", "loc_start": "BIGINT", "loc_end": "BIGINT",
                 "num_mark": "INTEGER", "seg_mean": "FLOAT"}
SEGMENTS = _records_cte("segments", "copy_number_alteration_segmented", SEGMENT_TYPES, ("id",), False)

GISTIC_TYPES = {"chromosome": "VARCHAR", "peak_start": "BIGINT", "peak_end": "BIGINT", "genes_in_region": "VARCHAR",
                "amp": "FLOAT", "q_value": "DOUBLE"}
GISTIC = _records_cte("gistic", "gistic", GISTIC_TYPES, ("chromosome",), False)

DISCRETE_LONG = _records_cte("discrete_long", "copy_number_alteration_discrete",
                             {"hugo_symbol": "VARCHAR", "entrez_gene_id": "INTEGER", "sample_id": "VARCHAR",
                              "value": "VARCHAR"}, (), False, "AND r.datatype = 'DISCRETE_LONG'")

DISCRETE = f"""discrete AS (
  SELECT meta_path, change_set_id, cancer_study_identifier, line_no, position::INTEGER AS position,
         coalesce(hugo_symbol, '') AS hugo_symbol, {_int("entrez_text")} AS entrez_gene_id, sample_id,
         {_int("cell")}::TINYINT AS value
  FROM discrete_wide WHERE cell <> 'NA' AND {_int("cell")} BETWEEN -2 AND 2
  UNION ALL
  SELECT meta_path, change_set_id, cancer_study_identifier, line_no, 0, hugo_symbol, entrez_gene_id, sample_id,
         {_int("value")}::TINYINT
  FROM discrete_long WHERE {_int("value")} BETWEEN -2 AND 2)"""

MAF_INTS = {"entrez_gene_id": "INTEGER", "start_position": "BIGINT", "end_position": "BIGINT",
            "t_alt_count": "INTEGER", "t_ref_count": "INTEGER", "n_alt_count": "INTEGER", "n_ref_count": "INTEGER"}
MAF_ORDER = ["hugo_symbol", "entrez_gene_id", "center", "ncbi_build", "chromosome", "start_position", "end_position",
             "strand", "variant_classification", "variant_type", "reference_allele", "tumor_seq_allele1",
             "tumor_seq_allele2", "dbsnp_rs", "tumor_sample_barcode", "matched_norm_sample_barcode",
             "mutation_status", "validation_status", "sequencer", "hgvsp_short", "t_alt_count", "t_ref_count",
             "n_alt_count", "n_ref_count"]
MAF_NEEDED = ["hugo_symbol", "ncbi_build", "chromosome", "variant_classification", "reference_allele",
              "tumor_seq_allele2", "tumor_sample_barcode", "hgvsp_short"]
MAF = "maf AS (\n  SELECT r.meta_path, r.change_set_id, r.cancer_study_identifier, c.line_no,\n         " + ", ".join(
    (_int(_na_blank(f"c.{col}"), MAF_INTS[col]) if col in MAF_INTS else _na_blank(f"c.{col}")) + f" AS {col}"
    for col in MAF_ORDER) + """,
         CASE WHEN c.annotation_note IS NOT NULL THEN map(['annotation_note'], [c.annotation_note])
              ELSE map([]::VARCHAR[], []::VARCHAR[]) END AS other
  FROM mutation_calls c JOIN routed r ON r.data_path = c.file_path
  WHERE r.target = 'maf' AND """ + " AND ".join(f"c.{col} IS NOT NULL" for col in MAF_NEEDED) + ")"

SAMPLE_VALUES = "sample_values AS (" + CLINICAL_VALUES("clinical_sample_attributes_values", True, True) + ")"
PATIENT_VALUES = "patient_values AS (" + CLINICAL_VALUES("clinical_patient_attributes_values", False, True) + ")"
STAGED = BASE + [ROUTES, LINES]

LOAD_MUTATION_CALLS = statement(BASE + [ROUTES, MAF], "SELECT meta_path, line_no, " + ", ".join(MAF_ORDER)
                                + ", other FROM maf")
LOAD_TIMELINE_EVENTS = statement(STAGED + [TIMELINE], "SELECT meta_path, line_no, " + ", ".join(TIMELINE_TYPES)
                                 + ", other FROM timeline")
LOAD_STRUCTURAL_VARIANTS = statement(STAGED + [SV], """SELECT meta_path, line_no, sample_id, sv_status,
       site1_hugo_symbol, site1_entrez_gene_id, site1_chromosome, site1_position, site2_hugo_symbol,
       site2_entrez_gene_id, site2_chromosome, site2_position, site2_effect_on_frame, ncbi_build, class,
       tumor_split_read_count, tumor_paired_end_read_count, event_info, dna_support, rna_support, sv_length,
       comments, other FROM sv""")
LOAD_MUTSIG_GENES = statement(STAGED + [MUTSIG], """SELECT meta_path, line_no, rank, gene, n, n_total, p, q
FROM mutsig WHERE rank IS NOT NULL""")
LOAD_CNA_DISCRETE = statement(STAGED + [GENE_MATRIX_ROWS("copy_number_alteration_discrete", "discrete_wide",
                                                         "AND r.datatype = 'DISCRETE'"), DISCRETE_LONG, DISCRETE],
                              """SELECT meta_path, line_no, position, hugo_symbol, entrez_gene_id, sample_id, value
FROM discrete""")

RECURRENT_PROTEIN_CHANGES = statement(BASE + [ROUTES, MAF], """SELECT hugo_symbol, hgvsp_short,
       count(DISTINCT (cancer_study_identifier, tumor_sample_barcode)) AS samples,
       count(DISTINCT cancer_study_identifier) AS studies
FROM maf GROUP BY hugo_symbol, hgvsp_short HAVING count(DISTINCT (cancer_study_identifier, tumor_sample_barcode)) >= 2""")

GENE_CO_MUTATION_PAIRS = statement(BASE + [ROUTES, MAF, """sets AS (
  SELECT DISTINCT cancer_study_identifier, tumor_sample_barcode, hugo_symbol FROM maf)""",
    """gene_n AS (SELECT cancer_study_identifier, hugo_symbol, count(*) AS n FROM sets GROUP BY ALL)"""],
    """SELECT p.cancer_study_identifier, p.gene_a, p.gene_b, p.both, na.n AS a_samples, nb.n AS b_samples
FROM (SELECT x.cancer_study_identifier, x.hugo_symbol AS gene_a, y.hugo_symbol AS gene_b, count(*) AS both
      FROM sets x JOIN sets y ON x.cancer_study_identifier = y.cancer_study_identifier
                              AND x.tumor_sample_barcode = y.tumor_sample_barcode
                              AND x.hugo_symbol COLLATE C < y.hugo_symbol COLLATE C
      GROUP BY ALL HAVING count(*) >= 5) p
JOIN gene_n na ON na.cancer_study_identifier = p.cancer_study_identifier AND na.hugo_symbol = p.gene_a
JOIN gene_n nb ON nb.cancer_study_identifier = p.cancer_study_identifier AND nb.hugo_symbol = p.gene_b""")

CNA_ALTERATION_FREQUENCY = statement(
    STAGED + [GENE_MATRIX_ROWS("copy_number_alteration_discrete", "discrete_wide", "AND r.datatype = 'DISCRETE'"),
              DISCRETE_LONG, DISCRETE],
    """SELECT cancer_study_identifier, hugo_symbol, count(DISTINCT sample_id) AS profiled,
       count(DISTINCT sample_id) FILTER (WHERE value = 2) AS amplified,
       count(DISTINCT sample_id) FILTER (WHERE value = -2) AS deleted
FROM discrete GROUP BY ALL""")

EXPRESSION_GENE_STATS = statement(STAGED + [GENE_MATRIX_ROWS("mrna_expression")], f"""
SELECT meta_path, genetic_alteration_type, coalesce(hugo_symbol, '') AS hugo_symbol, count(*) AS n,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, {_dec("cell")}::DOUBLE AS v FROM melted WHERE cell <> 'NA')
WHERE v IS NOT NULL GROUP BY ALL""")

EXPRESSION_ZSCORES = statement(STAGED + [GENE_MATRIX_ROWS("mrna_expression")], f"""
SELECT meta_path, line_no, sample_id, hugo_symbol,
       CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (v - mu) / sd END AS z
FROM (SELECT meta_path, line_no, sample_id, coalesce(hugo_symbol, '') AS hugo_symbol, v,
             avg(v) OVER (PARTITION BY meta_path, coalesce(hugo_symbol, '')) AS mu,
             stddev_samp(v) OVER (PARTITION BY meta_path, coalesce(hugo_symbol, '')) AS sd
      FROM (SELECT *, {_dec("cell")}::DOUBLE AS v FROM melted WHERE cell <> 'NA')
      WHERE v IS NOT NULL AND genetic_alteration_type = 'MRNA_EXPRESSION')""")

TREATMENT_SPANS = statement(STAGED + [TIMELINE], """SELECT meta_path, patient_id, coalesce(other['AGENT'], '') AS agent,
       count(*) AS events, min(start_date) AS first_start,
       sum(stop_date - start_date) FILTER (WHERE start_date IS NOT NULL AND stop_date IS NOT NULL) AS treated_days,
       count(*) FILTER (WHERE stop_date IS NULL) AS open_events
FROM timeline WHERE event_type = 'TREATMENT' GROUP BY ALL""")

FRACTION_GENOME_ALTERED = statement(STAGED + [SEGMENTS], """SELECT meta_path, id, sum(loc_end - loc_start) AS measured,
       sum(CASE WHEN abs(seg_mean) >= 0.2::FLOAT THEN loc_end - loc_start ELSE 0 END) AS altered,
       sum(CASE WHEN abs(seg_mean) >= 0.2::FLOAT THEN loc_end - loc_start ELSE 0 END) / sum(loc_end - loc_start)
         AS fraction
FROM segments WHERE loc_start IS NOT NULL AND loc_end IS NOT NULL AND seg_mean IS NOT NULL AND loc_end > loc_start
GROUP BY ALL""")

GISTIC_PEAK_GENES = statement(STAGED + [GISTIC], f"""SELECT DISTINCT meta_path, line_no, trim(g, {WS}) AS gene,
       genetic_alteration_type, chromosome, peak_start, peak_end, q_value
FROM gistic, unnest(string_split(genes_in_region, ',')) t(g)
WHERE genes_in_region IS NOT NULL AND trim(g, {WS}) <> ''""")

GENERIC_ASSAY_NUMERIC_VALUES = statement(STAGED + [FIRST_COLUMN_ROWS("generic_assay")], f"""
SELECT meta_path, line_no, position::INTEGER AS position, row_id AS entity_stable_id, name AS sample_id,
       CASE WHEN starts_with(cell, '>') THEN '>' WHEN starts_with(cell, '<') THEN '<' ELSE '' END AS qualifier,
       {_dec("CASE WHEN starts_with(cell, '>') OR starts_with(cell, '<') THEN substr(cell, 2) ELSE cell END",
             "DOUBLE")} AS number
FROM melted WHERE cell <> 'NA' AND name NOT IN ('NAME', 'DESCRIPTION', 'URL', '')""")

PROTEIN_REFERENCE_PARTS = statement(STAGED + [FIRST_COLUMN_ROWS("protein_level")], """
SELECT ref AS composite_element_ref, list_filter(string_split(split_part(ref, '|', 1), ' '), lambda x: x <> '') AS genes,
       CASE WHEN strpos(ref, '|') > 0 THEN substr(ref, strpos(ref, '|') + 1) ELSE '' END AS antibody
FROM (SELECT DISTINCT row_id AS ref FROM melted WHERE cell <> 'NA')""")

STRUCTURAL_VARIANT_PARTNERS = statement(STAGED + [SV], """SELECT site1_hugo_symbol, site2_hugo_symbol,
       count(DISTINCT (cancer_study_identifier, sample_id)) AS samples, count(*) AS events
FROM sv GROUP BY ALL""")

SAMPLES_WITHOUT_MUTATION_DATA = statement(STAGED + [MAF, SAMPLE_VALUES], """
SELECT DISTINCT s.change_set_id, s.cancer_study_identifier, s.sample_id FROM sample_values s
WHERE EXISTS (SELECT 1 FROM maf m WHERE m.change_set_id = s.change_set_id
                AND m.cancer_study_identifier = s.cancer_study_identifier)
  AND NOT EXISTS (SELECT 1 FROM maf m WHERE m.change_set_id = s.change_set_id
                    AND m.cancer_study_identifier = s.cancer_study_identifier AND m.tumor_sample_barcode = s.sample_id)""")

CASE_LIST_GAPS = statement(STAGED + [SAMPLE_VALUES], f"""
SELECT DISTINCT c.meta_path, c.item AS sample_id
FROM (SELECT meta_path, change_set_id, cancer_study_identifier,
             trim(unnest(string_split(coalesce(props['case_list_ids'], ''), chr(9))), {WS}) AS item
      FROM manifest WHERE is_case_list) c
WHERE c.item <> '' AND NOT EXISTS (
  SELECT 1 FROM sample_values s WHERE s.change_set_id = c.change_set_id
    AND s.cancer_study_identifier = c.cancer_study_identifier AND s.sample_id = c.item)""")

MERGE_CLINICAL_VALUES = statement(STAGED + [PATIENT_VALUES], """
SELECT v.cancer_study_identifier, v.patient_id, v.attribute,
       arg_max(v.value, (f.finished_at, v.change_set_id, v.line_no, v.meta_path)) AS value,
       arg_max(v.change_set_id, (f.finished_at, v.change_set_id, v.line_no, v.meta_path)) AS change_set_id
FROM patient_values v
JOIN (SELECT change_set_id, min(logged_at) AS finished_at FROM change_set_log
      WHERE status = 'FINISHED_STAGING' GROUP BY change_set_id) f USING (change_set_id)
GROUP BY ALL""")

EXPORT_EXPRESSION_MATRIX = statement(STAGED + [GENE_MATRIX_ROWS("mrna_expression")], f"""
SELECT meta_path, hugo_symbol, min(entrez) AS entrez_gene_id,
       map_from_entries(list({{'key': sample_id, 'value': v}})) AS values
FROM (SELECT meta_path, coalesce(hugo_symbol, '') AS hugo_symbol, sample_id,
             min({_int("entrez_text")}) AS entrez, arg_min({_dec("cell")}, line_no) AS v
      FROM melted WHERE cell <> 'NA' GROUP BY ALL)
GROUP BY ALL""")

CLINICAL_ATTRIBUTE_COMPLETENESS = statement(STAGED, """
SELECT r.meta_path, a.attribute, coalesce(e.entities, 0) AS entities, coalesce(f.filled, 0) AS filled,
       CASE WHEN coalesce(e.entities, 0) > 0 THEN coalesce(f.filled, 0) / e.entities END AS fraction
FROM routed r
JOIN headers h ON h.file_path = r.data_path
JOIN LATERAL (SELECT i, string_split(h.header, chr(9))[i] AS attribute
              FROM range(1, len(string_split(h.header, chr(9))) + 1) t(i)) a ON TRUE
LEFT JOIN (SELECT file_path, count(*) AS entities FROM body GROUP BY file_path) e ON e.file_path = r.data_path
LEFT JOIN (SELECT file_path, i, count(*) AS filled FROM body, range(1, len(cells) + 1) t(i)
           WHERE cells[i] NOT IN ('NA', '[Not Available]', '[Not Applicable]', '') GROUP BY ALL) f
       ON f.file_path = r.data_path AND f.i = a.i
WHERE r.target IN ('clinical_patient_attributes_values', 'clinical_sample_attributes_values')
  AND a.attribute NOT IN ('PATIENT_ID', 'SAMPLE_ID')
  AND list_position(string_split(h.header, chr(9)), a.attribute) = a.i""")


# ---------------------------------------------------------------- publishing
def _definitions_cte(name: str, target: str) -> str:
    """Clinical attribute definitions of one target, with their manifest lineage."""
    first = ", ".join(
        f"max(CASE WHEN l.line_no = {i} THEN trim({'ltrim(l.text, ' + repr('#') + ')' if i < 5 else 'l.text'}, {WS}) END)"
        f" AS l{i}" for i in range(1, 6))
    return f"""{name}_lines AS (
  SELECT r.meta_path, r.change_set_id, r.cancer_study_identifier, {first}
  FROM routed r JOIN lines l ON l.file_path = r.data_path
  WHERE r.target = '{target}' AND l.line_no <= 5 GROUP BY ALL),
{name} AS (
  SELECT meta_path, change_set_id, cancer_study_identifier, a5[i] AS attribute, a1[i] AS name,
         a2[i] AS description, a3[i] AS type, {_int("a4[i]", "BIGINT")} AS priority
  FROM (SELECT *, string_split(l1, chr(9)) AS a1, string_split(l2, chr(9)) AS a2, string_split(l3, chr(9)) AS a3,
               string_split(l4, chr(9)) AS a4, string_split(l5, chr(9)) AS a5 FROM {name}_lines
        WHERE coalesce(l1, '') <> '' AND coalesce(l2, '') <> '' AND coalesce(l3, '') <> ''
          AND coalesce(l4, '') <> '' AND coalesce(l5, '') <> ''),
       unnest(range(1, len(a5) + 1)) t(i)
  WHERE len(a1) = len(a5) AND len(a2) = len(a5) AND len(a3) = len(a5) AND len(a4) = len(a5)
    AND a5[i] NOT IN ('PATIENT_ID', 'SAMPLE_ID'))"""


PUBLISH = [
    """ord AS (
  SELECT change_set_id, row_number() OVER (ORDER BY min(logged_at), change_set_id) AS seq
  FROM change_set_log WHERE status = 'FINISHED_STAGING' GROUP BY change_set_id)""",
    """cancer_types AS (
  SELECT r.change_set_id, o.seq, coalesce(list_extract(string_split(l.text, chr(9)), 1), '') AS type_of_cancer_id,
         coalesce(list_extract(string_split(l.text, chr(9)), 2), '') AS name,
         coalesce(list_extract(string_split(l.text, chr(9)), 3), '') AS dedicated_color,
         coalesce(list_extract(string_split(l.text, chr(9)), 4), '') AS short_name,
         coalesce(list_extract(string_split(l.text, chr(9)), 5), '') AS parent
  FROM lines l JOIN routed r ON r.data_path = l.file_path JOIN ord o ON o.change_set_id = r.change_set_id
  WHERE r.target = 'cancer_type' AND NOT starts_with(l.text, '#') AND l.text <> ''),
pub_cancer_types AS (
  SELECT * FROM cancer_types c
  WHERE c.seq = (SELECT min(seq) FROM cancer_types x WHERE x.type_of_cancer_id = c.type_of_cancer_id))""",
    """study_rows AS (
  SELECT m.*, o.seq FROM manifest m JOIN ord o USING (change_set_id) WHERE map_contains(m.other, 'type_of_cancer')),
studies AS (
  SELECT cancer_study_identifier, min(seq) AS seq, arg_min(other, (seq, meta_path)) AS other
  FROM study_rows GROUP BY cancer_study_identifier),
pub_studies AS (
  SELECT s.*, row_number() OVER (ORDER BY seq, cancer_study_identifier) AS cancer_study_id FROM studies s)""",
    PATIENT_VALUES,
    """pv AS (
  SELECT v.*, o.seq, s.cancer_study_id FROM patient_values v JOIN ord o USING (change_set_id)
  JOIN pub_studies s ON s.cancer_study_identifier = v.cancer_study_identifier AND s.seq <= o.seq),
pub_patients AS (
  SELECT *, row_number() OVER (ORDER BY seq, cancer_study_id, stable_id) AS internal_id
  FROM (SELECT cancer_study_id, patient_id AS stable_id, min(seq) AS seq FROM pv GROUP BY ALL)),
pv_resolved AS (
  SELECT v.*, p.internal_id FROM pv v JOIN pub_patients p
    ON p.cancer_study_id = v.cancer_study_id AND p.stable_id = v.patient_id AND p.seq <= v.seq),
pub_patient_values AS (
  SELECT DISTINCT internal_id, attribute AS attr_id, value AS attr_value FROM pv_resolved v
  WHERE seq = (SELECT min(seq) FROM pv_resolved x WHERE x.internal_id = v.internal_id AND x.attribute = v.attribute))""",
    _definitions_cte("patient_defs", "clinical_patient_attributes"),
    _definitions_cte("sample_defs", "clinical_sample_attributes"),
    """pub_attribute_meta AS (
  SELECT d.attribute AS attr_id, arg_min(d.name, (o.seq, d.meta_path)) AS display_name,
         arg_min(d.description, (o.seq, d.meta_path)) AS description,
         arg_min(d.type, (o.seq, d.meta_path)) AS datatype, kind AS patient_attribute,
         arg_min(d.priority, (o.seq, d.meta_path)) AS priority, s.cancer_study_id,
         min(o.seq) AS seq
  FROM (SELECT *, 1 AS kind FROM patient_defs UNION ALL SELECT *, 0 AS kind FROM sample_defs) d
  JOIN ord o USING (change_set_id)
  JOIN pub_studies s ON s.cancer_study_identifier = d.cancer_study_identifier AND s.seq <= o.seq
  GROUP BY d.attribute, kind, s.cancer_study_id)""",
    SAMPLE_VALUES,
    """sv AS (
  SELECT v.*, o.seq, p.internal_id AS patient_internal_id FROM sample_values v JOIN ord o USING (change_set_id)
  JOIN pub_studies s ON s.cancer_study_identifier = v.cancer_study_identifier AND s.seq <= o.seq
  JOIN pub_patients p ON p.cancer_study_id = s.cancer_study_id AND p.stable_id = v.patient_id AND p.seq <= o.seq),
samples AS (
  SELECT patient_internal_id AS patient_id, sample_id AS stable_id, min(seq) AS seq FROM sv GROUP BY ALL),
pub_samples AS (
  SELECT s.*, (SELECT min(v.value) FROM sv v WHERE v.patient_internal_id = s.patient_id AND v.sample_id = s.stable_id
                 AND v.seq = s.seq AND v.attribute = 'SAMPLE_TYPE') AS sample_type,
         row_number() OVER (ORDER BY s.seq, s.patient_id, s.stable_id) AS internal_id
  FROM samples s),
sv_resolved AS (
  SELECT v.*, s.internal_id FROM sv v JOIN pub_samples s
    ON s.patient_id = v.patient_internal_id AND s.stable_id = v.sample_id AND s.seq <= v.seq),
pub_sample_values AS (
  SELECT DISTINCT internal_id, attribute AS attr_id, value AS attr_value FROM sv_resolved v
  WHERE seq = (SELECT min(seq) FROM sv_resolved x WHERE x.internal_id = v.internal_id AND x.attribute = v.attribute))""",
    """profile_rows AS (
  SELECT m.*, o.seq, s.cancer_study_id FROM manifest m JOIN ord o USING (change_set_id)
  JOIN pub_studies s ON s.cancer_study_identifier = m.cancer_study_identifier AND s.seq <= o.seq
  WHERE m.genetic_alteration_type <> '' AND m.datatype <> '' AND m.stable_id <> ''
    AND map_contains(m.other, 'profile_name') AND m.genetic_alteration_type NOT IN ('CLINICAL', 'CANCER_TYPE')),
pub_profiles AS (
  SELECT *, row_number() OVER (ORDER BY seq, cancer_study_id, stable_id) AS genetic_profile_id
  FROM (SELECT cancer_study_id, stable_id, min(seq) AS seq,
               arg_min(genetic_alteration_type, (seq, meta_path)) AS genetic_alteration_type,
               arg_min(datatype, (seq, meta_path)) AS datatype, arg_min(other, (seq, meta_path)) AS other
        FROM profile_rows GROUP BY cancer_study_id, stable_id))""",
    MAF,
    """sample_keys AS (
  SELECT p.cancer_study_id, s.stable_id AS barcode, s.internal_id AS sample_id, s.seq AS sample_seq
  FROM pub_samples s JOIN pub_patients p ON p.internal_id = s.patient_id),
calls AS (
  SELECT c.*, o.seq, st.cancer_study_id, k.sample_id AS sample_internal_id
  FROM maf c JOIN ord o USING (change_set_id)
  JOIN pub_studies st ON st.cancer_study_identifier = c.cancer_study_identifier AND st.seq <= o.seq
  JOIN sample_keys k ON k.cancer_study_id = st.cancer_study_id AND k.barcode = c.tumor_sample_barcode
   AND k.sample_seq <= o.seq),
calls_genes AS (
  SELECT c.*, g.entrez_gene_id AS gene FROM calls c
  LEFT JOIN gene_catalog g ON g.entrez_gene_id = c.entrez_gene_id OR g.hugo_gene_symbol = c.hugo_symbol),
event_calls AS (
  SELECT *, min(seq) OVER (PARTITION BY gene, chromosome, start_position, end_position, reference_allele,
                                        variant_classification) AS first_seq FROM calls_genes),
pub_events AS (
  SELECT *, row_number() OVER (ORDER BY seq, entrez_gene_id NULLS FIRST, chr NULLS FIRST,
                                        start_position NULLS FIRST, end_position NULLS FIRST,
                                        reference_allele NULLS FIRST, mutation_type NULLS FIRST) AS mutation_event_id
  FROM (SELECT gene AS entrez_gene_id, chromosome AS chr, start_position, end_position, reference_allele,
               variant_classification AS mutation_type, min(seq) AS seq,
               min(tumor_seq_allele1) FILTER (WHERE seq = first_seq) AS tumor_seq_allele,
               min(ncbi_build) FILTER (WHERE seq = first_seq) AS ncbi_build,
               min(strand) FILTER (WHERE seq = first_seq) AS strand,
               min(variant_type) FILTER (WHERE seq = first_seq) AS variant_type,
               min(dbsnp_rs) FILTER (WHERE seq = first_seq) AS db_snp_rs
        FROM event_calls GROUP BY ALL))""",
    """mutation_rows AS (
  SELECT e.mutation_event_id, p.genetic_profile_id, c.sample_internal_id AS sample_id, c.gene AS entrez_gene_id,
         c.center, c.sequencer, c.mutation_status, c.validation_status, c.tumor_seq_allele1, c.tumor_seq_allele2,
         c.matched_norm_sample_barcode, c.t_alt_count AS tumor_alt_count, c.t_ref_count AS tumor_ref_count,
         c.n_alt_count AS normal_alt_count, c.n_ref_count AS normal_ref_count, c.hgvsp_short AS amino_acid_change,
         c.seq, c.change_set_id
  FROM calls_genes c
  JOIN pub_events e ON e.entrez_gene_id IS NOT DISTINCT FROM c.gene AND e.chr IS NOT DISTINCT FROM c.chromosome
   AND e.start_position IS NOT DISTINCT FROM c.start_position AND e.end_position IS NOT DISTINCT FROM c.end_position
   AND e.reference_allele IS NOT DISTINCT FROM c.reference_allele
   AND e.mutation_type IS NOT DISTINCT FROM c.variant_classification
  JOIN manifest m ON m.meta_path = c.meta_path
  JOIN pub_profiles p ON p.cancer_study_id = c.cancer_study_id AND p.genetic_alteration_type = m.genetic_alteration_type
   AND p.datatype = m.datatype AND p.stable_id = m.stable_id AND p.seq <= c.seq),
pub_mutations AS (
  SELECT * FROM mutation_rows m
  WHERE seq = (SELECT min(seq) FROM mutation_rows x WHERE x.mutation_event_id = m.mutation_event_id
                 AND x.genetic_profile_id = m.genetic_profile_id AND x.sample_id = m.sample_id))""",
]
PUBLISH_CTES = STAGED + PUBLISH

PUBLISH_CANCER_TYPES = statement(STAGED + PUBLISH[:2], """SELECT type_of_cancer_id, name, dedicated_color, short_name,
       parent FROM pub_cancer_types""")
PUBLISH_PATIENTS = statement(PUBLISH_CTES, "SELECT internal_id, stable_id, cancer_study_id FROM pub_patients")
PUBLISH_PATIENT_VALUES = statement(PUBLISH_CTES, "SELECT internal_id, attr_id, attr_value FROM pub_patient_values")
PUBLISH_PATIENT_ATTRIBUTE_META = statement(PUBLISH_CTES, """SELECT attr_id, display_name, description, datatype,
       patient_attribute, priority, cancer_study_id FROM pub_attribute_meta WHERE patient_attribute = 1""")
PUBLISH_SAMPLE_ATTRIBUTE_META = statement(PUBLISH_CTES, """SELECT attr_id, display_name, description, datatype,
       patient_attribute, priority, cancer_study_id FROM pub_attribute_meta WHERE patient_attribute = 0""")
PUBLISH_SAMPLES = statement(PUBLISH_CTES, "SELECT internal_id, stable_id, sample_type, patient_id FROM pub_samples")
PUBLISH_SAMPLE_VALUES = statement(PUBLISH_CTES, "SELECT internal_id, attr_id, attr_value FROM pub_sample_values")
PUBLISH_PROFILES = statement(PUBLISH_CTES, """SELECT genetic_profile_id, stable_id, cancer_study_id,
       genetic_alteration_type, coalesce(other['generic_assay_type'], '') AS generic_assay_type, datatype,
       other['profile_name'] AS name, coalesce(other['description'], '') AS description,
       CASE WHEN other['show_profile_in_analysis_tab'] = 'true' THEN 1 ELSE 0 END AS show_profile_in_analysis_tab,
       coalesce(other['pivot_threshold'], '') AS pivot_threshold, coalesce(other['sort_order'], '') AS sort_order,
       coalesce(other['patient_level'], '') AS patient_level FROM pub_profiles""")
PUBLISH_MUTATION_EVENTS = statement(PUBLISH_CTES, """SELECT mutation_event_id, entrez_gene_id, chr, start_position,
       end_position, reference_allele, tumor_seq_allele, 'MUTATED' AS protein_change, mutation_type, ncbi_build,
       strand, variant_type, db_snp_rs, NULL::VARCHAR AS db_snp_val_status, 1 AS canonical_transcript,
       '' AS keyword FROM pub_events""")
PUBLISH_MUTATIONS = statement(PUBLISH_CTES, """SELECT mutation_event_id, genetic_profile_id, sample_id, entrez_gene_id,
       center, sequencer, mutation_status, validation_status, tumor_seq_allele1, tumor_seq_allele2,
       matched_norm_sample_barcode, tumor_alt_count, tumor_ref_count, normal_alt_count, normal_ref_count,
       amino_acid_change FROM pub_mutations""")
_MUT_STUDY = """muts AS (
  SELECT m.*, p.cancer_study_id FROM pub_mutations m JOIN pub_samples s ON s.internal_id = m.sample_id
  JOIN pub_patients p ON p.internal_id = s.patient_id)"""
PATIENTS_PER_ATTRIBUTE_VALUE = statement(PUBLISH_CTES, """SELECT s.cancer_study_identifier, v.attr_id, v.attr_value,
       count(DISTINCT v.internal_id) AS patients
FROM pub_patient_values v JOIN pub_patients p USING (internal_id)
JOIN pub_studies s ON s.cancer_study_id = p.cancer_study_id GROUP BY ALL""")
MUTATED_SAMPLES_PER_GENE = statement(PUBLISH_CTES + [_MUT_STUDY], """SELECT g.cancer_study_id, g.entrez_gene_id,
       c.hugo_gene_symbol, g.mutated_samples, t.study_samples, g.mutated_samples / t.study_samples AS frequency
FROM (SELECT cancer_study_id, entrez_gene_id, count(DISTINCT sample_id) AS mutated_samples FROM muts
      WHERE entrez_gene_id IS NOT NULL GROUP BY ALL) g
JOIN (SELECT cancer_study_id, count(DISTINCT sample_id) AS study_samples FROM muts
      WHERE entrez_gene_id IS NOT NULL GROUP BY ALL) t USING (cancer_study_id)
LEFT JOIN gene_catalog c ON c.entrez_gene_id = g.entrez_gene_id""")
SAMPLE_MUTATION_COUNTS = statement(PUBLISH_CTES, """SELECT m.sample_id, s.stable_id, m.genetic_profile_id,
       count(DISTINCT m.mutation_event_id) AS mutation_count, count(*) AS calls
FROM pub_mutations m JOIN pub_samples s ON s.internal_id = m.sample_id GROUP BY ALL""")
STUDY_OVERVIEW = statement(PUBLISH_CTES + [_MUT_STUDY], """SELECT s.cancer_study_id, s.cancer_study_identifier,
       (SELECT count(*) FROM pub_patients p WHERE p.cancer_study_id = s.cancer_study_id) AS patients,
       (SELECT count(*) FROM pub_samples x JOIN pub_patients p ON p.internal_id = x.patient_id
         WHERE p.cancer_study_id = s.cancer_study_id) AS samples,
       (SELECT count(*) FROM pub_profiles p WHERE p.cancer_study_id = s.cancer_study_id) AS profiles,
       (SELECT count(*) FROM muts m WHERE m.cancer_study_id = s.cancer_study_id) AS mutations,
       (SELECT count(DISTINCT sample_id) FROM muts m WHERE m.cancer_study_id = s.cancer_study_id) AS mutated_samples
FROM pub_studies s""")
PATIENT_ID_REUSE = statement(PUBLISH_CTES, """SELECT p.stable_id, count(DISTINCT p.cancer_study_id) AS studies,
       list_sort(list(DISTINCT s.cancer_study_identifier)) AS study_identifiers
FROM pub_patients p JOIN pub_studies s USING (cancer_study_id) GROUP BY p.stable_id
HAVING count(DISTINCT p.cancer_study_id) >= 2""")
SHARED_MUTATION_EVENTS = statement(PUBLISH_CTES + [_MUT_STUDY], """SELECT mutation_event_id,
       count(DISTINCT cancer_study_id) AS studies, count(DISTINCT sample_id) AS samples
FROM muts GROUP BY mutation_event_id HAVING count(DISTINCT cancer_study_id) >= 2""")

# Query name -> reference statement.
REFERENCE_SQL = {
    "parse_meta_properties": PARSE_META_PROPERTIES,
    "discover_meta_files": DISCOVER_META_FILES,
    "build_manifest": BUILD_MANIFEST,
    "route_data_files": ROUTE_DATA_FILES,
    "scan_file_headers": SCAN_FILE_HEADERS,
    "case_list_members": CASE_LIST_MEMBERS,
    "load_mrna_expression": LOAD_MRNA_EXPRESSION,
    "load_cna_continuous": LOAD_CNA_CONTINUOUS,
    "load_protein_levels": LOAD_PROTEIN_LEVELS,
    "load_geneset_scores": LOAD_GENESET_SCORES,
    "load_generic_assay": LOAD_GENERIC_ASSAY,
    "load_gene_panels": LOAD_GENE_PANELS,
    "gene_panel_coverage": GENE_PANEL_COVERAGE,
    "load_cancer_types": LOAD_CANCER_TYPES,
    "load_patient_attribute_values": LOAD_PATIENT_ATTRIBUTE_VALUES,
    "load_sample_attribute_values": LOAD_SAMPLE_ATTRIBUTE_VALUES,
    "load_patient_attribute_definitions": LOAD_PATIENT_ATTRIBUTE_DEFINITIONS,
    "load_sample_attribute_definitions": LOAD_SAMPLE_ATTRIBUTE_DEFINITIONS,
    "load_gistic_peaks": LOAD_GISTIC_PEAKS,
    "load_cna_segments": LOAD_CNA_SEGMENTS,
    "change_set_status": CHANGE_SET_STATUS,
    "change_set_timings": CHANGE_SET_TIMINGS,
    "stalled_change_sets": STALLED_CHANGE_SETS,
    "latest_change_set_per_study": LATEST_CHANGE_SET_PER_STUDY,
    "resolve_call_genes": RESOLVE_CALL_GENES,
    "load_mutation_calls": LOAD_MUTATION_CALLS,
    "load_timeline_events": LOAD_TIMELINE_EVENTS,
    "load_structural_variants": LOAD_STRUCTURAL_VARIANTS,
    "load_mutsig_genes": LOAD_MUTSIG_GENES,
    "load_cna_discrete": LOAD_CNA_DISCRETE,
    "recurrent_protein_changes": RECURRENT_PROTEIN_CHANGES,
    "gene_co_mutation_pairs": GENE_CO_MUTATION_PAIRS,
    "cna_alteration_frequency": CNA_ALTERATION_FREQUENCY,
    "expression_gene_stats": EXPRESSION_GENE_STATS,
    "expression_zscores": EXPRESSION_ZSCORES,
    "treatment_spans": TREATMENT_SPANS,
    "fraction_genome_altered": FRACTION_GENOME_ALTERED,
    "gistic_peak_genes": GISTIC_PEAK_GENES,
    "generic_assay_numeric_values": GENERIC_ASSAY_NUMERIC_VALUES,
    "protein_reference_parts": PROTEIN_REFERENCE_PARTS,
    "structural_variant_partners": STRUCTURAL_VARIANT_PARTNERS,
    "samples_without_mutation_data": SAMPLES_WITHOUT_MUTATION_DATA,
    "case_list_gaps": CASE_LIST_GAPS,
    "merge_clinical_values": MERGE_CLINICAL_VALUES,
    "export_expression_matrix": EXPORT_EXPRESSION_MATRIX,
    "clinical_attribute_completeness": CLINICAL_ATTRIBUTE_COMPLETENESS,
    "publish_cancer_types": PUBLISH_CANCER_TYPES,
    "publish_patients": PUBLISH_PATIENTS,
    "publish_patient_values": PUBLISH_PATIENT_VALUES,
    "publish_patient_attribute_meta": PUBLISH_PATIENT_ATTRIBUTE_META,
    "publish_sample_attribute_meta": PUBLISH_SAMPLE_ATTRIBUTE_META,
    "publish_samples": PUBLISH_SAMPLES,
    "publish_sample_values": PUBLISH_SAMPLE_VALUES,
    "publish_profiles": PUBLISH_PROFILES,
    "publish_mutation_events": PUBLISH_MUTATION_EVENTS,
    "publish_mutations": PUBLISH_MUTATIONS,
    "patients_per_attribute_value": PATIENTS_PER_ATTRIBUTE_VALUE,
    "mutated_samples_per_gene": MUTATED_SAMPLES_PER_GENE,
    "sample_mutation_counts": SAMPLE_MUTATION_COUNTS,
    "study_overview": STUDY_OVERVIEW,
    "patient_id_reuse": PATIENT_ID_REUSE,
    "shared_mutation_events": SHARED_MUTATION_EVENTS,
}
