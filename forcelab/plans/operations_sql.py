"""Reference SQL (DuckDB dialect) for quality, request and file jobs."""

from __future__ import annotations

from forcelab.plans.analysis_sql import BUILD_MASTER_TABLE_SQL, COERCE_FORCES_SQL, GROUP_LISTS_SQL, _ORDER
from forcelab.plans.design_sql import _dims

_REQUIRED = ["Element Forces - Columns", "Column Object Connectivity", "Point Object Connectivity",
             "Frame Assigns - Summary", "Group Assignments"]
_REQ_LIST = "[" + ", ".join(f"'{s}'" for s in _REQUIRED) + "]"

VALIDATE_WORKBOOKS_SQL = f"""
SELECT model_id, len(missing) = 0 AS accepted, missing AS missing_sheets,
       CAST((SELECT COUNT(DISTINCT x) FROM unnest(sheets) AS t(x) WHERE x IS NOT NULL AND NOT list_contains({_REQ_LIST}, x)) AS BIGINT) AS extra_sheets,
       received_at
FROM (SELECT *, list_filter({_REQ_LIST}, lambda s: NOT COALESCE(list_contains(sheets, s), false)) AS missing FROM workbooks)
"""

LATEST_DESIGN_FILES_SQL = """
SELECT path, doc_id, model_id, modified_at, versions FROM (
  SELECT path, doc_id, model_id, modified_at, COUNT(*) OVER (PARTITION BY path) AS versions,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, doc_id DESC) AS rn
  FROM design_files) WHERE rn = 1
"""

FORCE_DATA_QUALITY_SQL = f"""
WITH raw AS (SELECT model_id, COUNT(*) AS n_rows, COUNT(*) - COUNT(DISTINCT row_id) AS repeated_rows
             FROM column_forces GROUP BY model_id),
rec AS ({COERCE_FORCES_SQL}),
per_rec AS (SELECT model_id, SUM(bad_cells) AS bad_cells,
                   SUM(CASE WHEN story IS NULL OR unique_name IS NULL OR output_case IS NULL THEN 1 ELSE 0 END) AS null_keys
            FROM rec GROUP BY model_id),
el AS (SELECT DISTINCT model_id, unique_name FROM rec WHERE unique_name IS NOT NULL),
cc AS (SELECT model_id, unique_name, COUNT(*) AS n FROM column_connectivity WHERE unique_name IS NOT NULL GROUP BY ALL),
sec AS (SELECT DISTINCT model_id, unique_name FROM frame_sections WHERE unique_name IS NOT NULL),
grp AS (SELECT model_id, unique_name FROM ({GROUP_LISTS_SQL})),
mp AS (SELECT DISTINCT c.model_id, c.unique_name FROM column_connectivity c
       WHERE c.unique_name IS NOT NULL AND (
         (c.pt_i IS NOT NULL AND NOT EXISTS (SELECT 1 FROM point_coords p WHERE p.model_id = c.model_id AND p.point_id = c.pt_i))
         OR (c.pt_j IS NOT NULL AND NOT EXISTS (SELECT 1 FROM point_coords p WHERE p.model_id = c.model_id AND p.point_id = c.pt_j)))),
per_el AS (
  SELECT e.model_id, COUNT(*) AS elements,
         SUM(CASE WHEN cc.n IS NULL THEN 1 ELSE 0 END) AS no_connectivity,
         SUM(CASE WHEN cc.n >= 2 THEN 1 ELSE 0 END) AS multi_connectivity,
         SUM(CASE WHEN sec.unique_name IS NULL THEN 1 ELSE 0 END) AS no_section,
         SUM(CASE WHEN grp.unique_name IS NULL THEN 1 ELSE 0 END) AS ungrouped,
         SUM(CASE WHEN mp.unique_name IS NULL THEN 0 ELSE 1 END) AS missing_point
  FROM el e LEFT JOIN cc USING (model_id, unique_name) LEFT JOIN sec USING (model_id, unique_name)
  LEFT JOIN grp USING (model_id, unique_name) LEFT JOIN mp USING (model_id, unique_name) GROUP BY e.model_id)
SELECT raw.model_id, raw.n_rows, CAST(raw.repeated_rows AS BIGINT) AS repeated_rows,
       CAST(COALESCE(bad_cells, 0) AS BIGINT) AS bad_cells, CAST(COALESCE(null_keys, 0) AS BIGINT) AS null_keys,
       CAST(COALESCE(elements, 0) AS BIGINT) AS elements, CAST(COALESCE(no_connectivity, 0) AS BIGINT) AS no_connectivity,
       CAST(COALESCE(multi_connectivity, 0) AS BIGINT) AS multi_connectivity,
       CAST(COALESCE(no_section, 0) AS BIGINT) AS no_section, CAST(COALESCE(ungrouped, 0) AS BIGINT) AS ungrouped,
       CAST(COALESCE(missing_point, 0) AS BIGINT) AS missing_point
FROM raw LEFT JOIN per_rec USING (model_id) LEFT JOIN per_el USING (model_id)
"""

_B, _H, _ = _dims("analysis_section")


def _SEL(values: str, col: str) -> str:
    return f"CASE WHEN {values} IS NULL THEN {col} IS NOT NULL ELSE COALESCE(list_contains({values}, {col}), false) END"

PROCESS_EXPORT_REQUESTS_SQL = f"""
WITH m AS ({BUILD_MASTER_TABLE_SQL}),
r AS (SELECT DISTINCT ON (request_id) * FROM export_requests),
served AS (SELECT * FROM r WHERE model_id IN (SELECT model_id FROM m)
           AND template_id IN (SELECT template_id FROM design_templates)),
rows AS (
  SELECT s.request_id, s.template_id, m.* FROM served s JOIN m ON m.model_id = s.model_id
  WHERE (s.group_names IS NULL OR COALESCE(list_has_any(string_split(m.group_name, ', '), s.group_names), false))
    AND {_SEL('s.stories', 'm.story')} AND {_SEL('s.output_cases', 'm.output_case')}
    AND m.unique_name IS NOT NULL),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, group_name, unique_name ORDER BY {_ORDER}) AS rn
                         FROM rows) WHERE rn = 1),
agg AS (SELECT request_id, group_name, unique_name, max(length) AS length, COUNT(*) AS n_loads FROM rows GROUP BY ALL)
SELECT f.request_id, f.model_id, f.template_id, f.group_name, f.unique_name,
       trim(regexp_replace(translate(f.group_name, '/\\', '__'), '[^\\p{{L}}\\p{{N}} _.\\-]', '', 'g')) || '/' ||
       trim(regexp_replace(translate(f.unique_name, '/\\', '__'), '[^\\p{{L}}\\p{{N}} _.\\-]', '', 'g')) || '.SCO' AS path,
       a.n_loads, {_B} AS b, {_H} AS h, a.length * 1000.0 AS lu_mm
FROM first f JOIN agg a USING (request_id, group_name, unique_name)
"""

LOAD_TAKEDOWN_SQL = f"""
WITH lowest AS (SELECT model_id, unique_name, output_case, MIN(p) AS p FROM ({COERCE_FORCES_SQL})
                WHERE unique_name IS NOT NULL AND output_case IS NOT NULL AND p IS NOT NULL GROUP BY ALL),
ends AS (SELECT * FROM column_connectivity WHERE unique_name IS NOT NULL AND pt_i IS NOT NULL AND pt_j IS NOT NULL),
supports AS (SELECT DISTINCT a.model_id, a.unique_name, b.unique_name AS other FROM ends a
             JOIN ends b ON a.model_id = b.model_id AND a.pt_j = b.pt_i AND a.unique_name <> b.unique_name),
above AS (SELECT s.model_id, s.unique_name, l.output_case, COUNT(*) AS n, SUM(l.p) AS p
          FROM supports s JOIN lowest l ON s.model_id = l.model_id AND s.other = l.unique_name GROUP BY ALL)
SELECT l.model_id, l.unique_name, l.output_case, l.p, COALESCE(a.n, 0) AS n_above, COALESCE(a.p, 0) AS p_above, l.p - COALESCE(a.p, 0) AS added
FROM lowest l LEFT JOIN above a USING (model_id, unique_name, output_case)
"""
