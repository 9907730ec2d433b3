"""Reference SQL (DuckDB dialect) stating what the analysis jobs return.

Each constant is one statement over views named after the stored tables
(``column_forces``, ``column_connectivity``, ...). The tests run them on
DuckDB and compare the result with the Spark job of the same name.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _force(cell: str) -> str:
    text = f"trim({cell})"
    return (f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') AND isfinite(TRY_CAST({text} AS DOUBLE)) "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


_FORCES = ("p", "t", "v2", "v3", "m2", "m3")

COERCE_FORCES_SQL = f"""
SELECT model_id, row_id, story, unique_name, output_case,
       {', '.join(f'{_force(c)} AS {c}' for c in _FORCES)},
       CAST({' + '.join(f'CASE WHEN {c} IS NOT NULL AND ({_force(c)}) IS NULL THEN 1 ELSE 0 END' for c in _FORCES)} AS INTEGER) AS bad_cells
FROM (SELECT DISTINCT model_id, row_id, story, unique_name, output_case, p, t, v2, v3, m2, m3 FROM column_forces)
"""

GROUP_LISTS_SQL = """
SELECT model_id, unique_name, string_agg(group_name, ', ' ORDER BY row_id) AS group_name,
       COUNT(*) AS n_groups
FROM group_assignments WHERE unique_name IS NOT NULL AND group_name IS NOT NULL
GROUP BY model_id, unique_name
"""

WITH_CONNECTIVITY_SQL = """
SELECT f.model_id, f.row_id, c.row_id AS connectivity_row_id, f.unique_name, c.length, c.pt_i, c.pt_j
FROM (SELECT DISTINCT model_id, row_id, unique_name FROM column_forces) f
LEFT JOIN column_connectivity c ON c.model_id = f.model_id AND c.unique_name = f.unique_name
"""

WITH_ENDPOINTS_SQL = """
SELECT c.model_id, c.row_id, pi.row_id AS point_i_row_id, pj.row_id AS point_j_row_id, c.unique_name,
       pi.x AS xi, pi.y AS yi, pi.z AS zi, pj.x AS xj, pj.y AS yj, pj.z AS zj
FROM column_connectivity c
LEFT JOIN point_coords pi ON pi.model_id = c.model_id AND pi.point_id = c.pt_i
LEFT JOIN point_coords pj ON pj.model_id = c.model_id AND pj.point_id = c.pt_j
"""

WITH_SECTION_SQL = """
SELECT f.model_id, f.row_id, s.row_id AS section_row_id, s.analysis_section
FROM (SELECT DISTINCT model_id, row_id, unique_name FROM column_forces) f
LEFT JOIN frame_sections s ON s.model_id = f.model_id AND s.unique_name = f.unique_name
"""

BUILD_MASTER_TABLE_SQL = f"""
WITH cf AS ({COERCE_FORCES_SQL}), gl AS ({GROUP_LISTS_SQL})
SELECT f.model_id, f.row_id, c.row_id AS connectivity_row_id, pi.row_id AS point_i_row_id,
       pj.row_id AS point_j_row_id, s.row_id AS section_row_id, COALESCE(g.group_name, 'None') AS group_name,
       f.story, f.unique_name, f.output_case, f.p, f.t, f.v2, f.v3, f.m2, f.m3,
       c.length, c.pt_i, c.pt_j, pi.x AS xi, pi.y AS yi, pi.z AS zi, pj.x AS xj, pj.y AS yj, pj.z AS zj,
       s.analysis_section
FROM cf f
LEFT JOIN column_connectivity c ON c.model_id = f.model_id AND c.unique_name = f.unique_name
LEFT JOIN point_coords pi ON pi.model_id = f.model_id AND pi.point_id = c.pt_i
LEFT JOIN point_coords pj ON pj.model_id = f.model_id AND pj.point_id = c.pt_j
LEFT JOIN frame_sections s ON s.model_id = f.model_id AND s.unique_name = f.unique_name
LEFT JOIN gl g ON g.model_id = f.model_id AND g.unique_name = f.unique_name
"""

_SELECTED = f"(SELECT * FROM ({BUILD_MASTER_TABLE_SQL}) WHERE story IS NOT NULL AND output_case IS NOT NULL)"


def _story_num(c: str) -> str:
    u = f"upper({c})"
    return (f"CASE WHEN {u} = 'BASE' THEN -999 WHEN contains({u}, 'ROOF') THEN 999 "
            f"WHEN regexp_matches({u}, 'B[0-9]+') THEN -CAST(regexp_extract({u}, 'B([0-9]+)', 1) AS BIGINT) "
            f"WHEN regexp_matches({u}, '[0-9]') THEN CAST(regexp_extract({u}, '[0-9]+', 0) AS BIGINT) ELSE 0 END")


def _story_label(c: str) -> str:
    return f"CASE WHEN upper({c}) = 'BASE' THEN 'Base' ELSE replace(replace({c}, 'F', ''), 'f', '') END"


_METRICS = (
    ("p_tension", "max(CASE WHEN p > 0 THEN p END)"),
    ("p_compression", "min(CASE WHEN p < 0 THEN p END)"),
    ("t_abs", "max(abs(t))"), ("v2_abs", "max(abs(v2))"), ("v3_abs", "max(abs(v3))"),
    ("m2_abs", "max(abs(m2))"), ("m3_abs", "max(abs(m3))"),
)
_METRIC_AGGS = ", ".join(f"{expr} AS {name}" for name, expr in _METRICS)

STORY_NUMBERS_SQL = f"""
SELECT model_id, story, CAST({_story_num('story')} AS BIGINT) AS story_num, {_story_label('story')} AS story_label
FROM (SELECT DISTINCT model_id, story FROM column_forces WHERE story IS NOT NULL)
"""

STORY_ENVELOPE_SQL = f"""
SELECT model_id, story, CAST({_story_num('story')} AS BIGINT) AS story_num, {_story_label('story')} AS story_label,
       {_METRIC_AGGS}
FROM {_SELECTED} GROUP BY model_id, story
"""

_ORDER = "row_id, connectivity_row_id NULLS FIRST, point_i_row_id NULLS FIRST, point_j_row_id NULLS FIRST, section_row_id NULLS FIRST"

ELEMENT_ENVELOPE_SQL = f"""
WITH rows AS (SELECT * FROM {_SELECTED} WHERE unique_name IS NOT NULL),
first AS (
  SELECT * FROM (SELECT model_id, unique_name, xi, yi, zi, xj, yj, zj,
                        row_number() OVER (PARTITION BY model_id, unique_name ORDER BY {_ORDER}) AS rn FROM rows)
  WHERE rn = 1),
env AS (SELECT model_id, unique_name, {_METRIC_AGGS} FROM rows GROUP BY model_id, unique_name)
SELECT f.model_id, f.unique_name, f.xi, f.yi, f.zi, f.xj, f.yj, f.zj,
       e.p_tension, e.p_compression, e.t_abs, e.v2_abs, e.v3_abs, e.m2_abs, e.m3_abs
FROM first f JOIN env e USING (model_id, unique_name) WHERE f.xi IS NOT NULL
"""

WIREFRAME_SQL = f"""
SELECT model_id, unique_name, xi, yi, zi, xj, yj, zj FROM ({ELEMENT_ENVELOPE_SQL})
"""

_GOV = (
    (1, "P(T) [Max Axial Tension]", "p > 0", "p"),
    (2, "P(C) [Max Axial Compression]", "p < 0", "-p"),
    (3, "T [Absolute Max]", "t IS NOT NULL", "abs(t)"),
    (4, "V2 [Absolute Max]", "v2 IS NOT NULL", "abs(v2)"),
    (5, "V3 [Absolute Max]", "v3 IS NOT NULL", "abs(v3)"),
    (6, "M2 [Absolute Max]", "m2 IS NOT NULL", "abs(m2)"),
    (7, "M3 [Absolute Max]", "m3 IS NOT NULL", "abs(m3)"),
)


def _governing(keys: str, rows: str) -> str:
    parts = []
    for order, label, cond, score in _GOV:
        parts.append(
            f"SELECT * FROM (SELECT {order} AS metric_order, '{label}' AS maximum_type, *, "
            f"row_number() OVER (PARTITION BY {keys} ORDER BY {score} DESC, {_ORDER}) AS rn "
            f"FROM {rows} WHERE {cond}) WHERE rn = 1"
        )
    return " UNION ALL ".join(parts)


GOVERNING_ROWS_SQL = f"""
SELECT model_id, CAST(metric_order AS INTEGER) AS metric_order, maximum_type, row_id, story, unique_name,
       group_name, output_case, p, t, v2, m3, v3, m2, length, pt_i, pt_j, xi, yi, zi, xj, yj, zj, analysis_section
FROM ({_governing('model_id', _SELECTED)})
"""

ELEMENT_GOVERNING_CASES_SQL = f"""
SELECT model_id, unique_name, CAST(metric_order AS INTEGER) AS metric_order, output_case, story, row_id,
       CASE metric_order WHEN 1 THEN p WHEN 2 THEN p WHEN 3 THEN t WHEN 4 THEN v2 WHEN 5 THEN v3
            WHEN 6 THEN m2 ELSE m3 END AS value
FROM ({_governing('model_id, unique_name', f'(SELECT * FROM {_SELECTED} WHERE unique_name IS NOT NULL)')})
"""

GOVERNING_CASE_COUNTS_SQL = f"""
SELECT model_id, output_case, metric_order, COUNT(*) AS elements
FROM ({ELEMENT_GOVERNING_CASES_SQL}) GROUP BY model_id, output_case, metric_order
"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT model_id, story, story_num, story_label, '{name}' AS metric, {i + 1} AS metric_order, {name} AS value FROM env"
    for i, (name, _) in enumerate(_METRICS)
)

METRIC_SERIES_SQL = f"""
WITH env AS ({STORY_ENVELOPE_SQL})
SELECT model_id, story, story_num, story_label, metric, CAST(metric_order AS INTEGER) AS metric_order, value
FROM ({_UNPIVOT}) WHERE value IS NOT NULL
"""

FORMAT_FORCE_LABELS_SQL = f"""
SELECT model_id, story, metric, value, format('{{:,.2f}}', value) AS text FROM ({METRIC_SERIES_SQL})
"""

MODEL_ENVELOPE_SQL = f"""
SELECT model_id, COUNT(*) AS n_rows, COUNT(DISTINCT unique_name) AS elements, {_METRIC_AGGS}
FROM {_SELECTED} GROUP BY model_id
"""

METRIC_RANGES_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}),
models AS (SELECT DISTINCT model_id FROM ({STORY_ENVELOPE_SQL})),
names AS (SELECT * FROM (VALUES {', '.join(f"('{n}', {i + 1})" for i, (n, _) in enumerate(_METRICS))}) v(metric, metric_order)),
r AS (SELECT model_id, metric, min(value) AS lo, max(value) AS hi FROM s GROUP BY model_id, metric)
SELECT m.model_id, n.metric, CAST(n.metric_order AS INTEGER) AS metric_order, COALESCE(r.lo, 0.0) AS lo,
       COALESCE(r.hi, 0.0) AS hi, r.hi IS NOT NULL AS has_values,
       CASE WHEN r.hi IS NULL THEN 'N/A' ELSE format('{{:,.2f}}', r.hi) END AS label
FROM models m CROSS JOIN names n LEFT JOIN r ON r.model_id = m.model_id AND r.metric = n.metric
"""

FORCE_SEGMENTS_SQL = f"""
WITH env AS ({ELEMENT_ENVELOPE_SQL})
SELECT * FROM ({' UNION ALL '.join(
    f"SELECT model_id, unique_name, '{name}' AS metric, CAST({i + 1} AS INTEGER) AS metric_order, {name} AS value, "
    f"xi, yi, zi, xj, yj, zj FROM env"
    for i, (name, _) in enumerate(_METRICS))})
WHERE value IS NOT NULL AND xi IS NOT NULL AND xj IS NOT NULL
"""
