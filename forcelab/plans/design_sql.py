"""Reference SQL (DuckDB dialect) for the export-input jobs; see ``analysis_sql``."""

from __future__ import annotations

from forcelab.plans.analysis_sql import _ORDER, _SELECTED


def _dims(section: str) -> tuple[str, str, str]:
    runs = f"regexp_extract_all(COALESCE({section}, ''), '[0-9]+')"
    b = f"COALESCE(TRY_CAST({runs}[1] AS DOUBLE), 500.0)"
    h = f"COALESCE(TRY_CAST({runs}[2] AS DOUBLE), {b})"
    return b, h, f"CAST(len({runs}) AS INTEGER)"


_B, _H, _RUNS = _dims("analysis_section")

SECTION_DIMENSIONS_SQL = f"""
SELECT model_id, analysis_section, {_B} AS b, {_H} AS h, {_RUNS} AS digit_runs
FROM (SELECT DISTINCT model_id, analysis_section FROM frame_sections WHERE design_type = 'Column')
"""

_ROWS = f"(SELECT * FROM {_SELECTED} WHERE unique_name IS NOT NULL)"

EXPORT_ELEMENTS_SQL = f"""
WITH r AS {_ROWS},
first AS (SELECT model_id, group_name, unique_name, analysis_section FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, group_name, unique_name ORDER BY {_ORDER}) AS rn FROM r)
  WHERE rn = 1),
agg AS (SELECT model_id, group_name, unique_name, max(length) AS length, COUNT(*) AS n_loads
        FROM r GROUP BY model_id, group_name, unique_name)
SELECT f.model_id, f.group_name, f.unique_name, f.analysis_section, {_B} AS b, {_H} AS h,
       a.length, a.length * 1000.0 AS lu_mm, a.n_loads
FROM first f JOIN agg a USING (model_id, group_name, unique_name)
"""

DESIGN_PARAMETERS_SQL = f"""
WITH e AS ({EXPORT_ELEMENTS_SQL})
SELECT model_id, group_name, unique_name, CAST(key_order AS INTEGER) AS key_order, param_key, num_value, text_value FROM (
  SELECT model_id, group_name, unique_name, 1 AS key_order, 'Cm bcol' AS param_key, b AS num_value, NULL::VARCHAR AS text_value FROM e
  UNION ALL SELECT model_id, group_name, unique_name, 2, 'Cm hcol', h, NULL FROM e
  UNION ALL SELECT model_id, group_name, unique_name, 3, 'Cm D', b, NULL FROM e
  UNION ALL SELECT model_id, group_name, unique_name, 4, 'LuYY', lu_mm, NULL FROM e
  UNION ALL SELECT model_id, group_name, unique_name, 5, 'LuZZ', lu_mm, NULL FROM e
  UNION ALL SELECT model_id, group_name, unique_name, 6, 'Member Name', NULL, unique_name FROM e)
"""

SECTIONAL_LOADS_SQL = f"""
SELECT model_id, group_name, unique_name,
       CAST(row_number() OVER (PARTITION BY model_id, group_name, unique_name ORDER BY {_ORDER}) AS INTEGER) AS lc,
       row_id, p AS nf, t AS tf, v2 AS vfz, m3 AS mfy, 1 AS cmy, v3 AS vfy, m2 AS mfz, 1 AS cmz, 0 AS pdistr,
       1 AS check_lc, 1 AS load_type, output_case AS comment, 0 AS auto_gen, 1 AS sust_factor, 1 AS serv_ld_factor
FROM {_ROWS}
"""


def _safe(c: str) -> str:
    return f"trim(regexp_replace(translate({c}, '/\\', '__'), '[^\\p{{L}}\\p{{N}} _.\\-]', '', 'g'))"


EXPORT_PATHS_SQL = f"""
SELECT model_id, group_name, unique_name, {_safe('group_name')} AS group_dir, {_safe('unique_name')} || '.SCO' AS file_name,
       {_safe('group_name')} || '/' || {_safe('unique_name')} || '.SCO' AS path
FROM ({EXPORT_ELEMENTS_SQL})
"""

EXPORT_PATH_AUDIT_SQL = f"""
WITH p AS ({EXPORT_PATHS_SQL})
SELECT * FROM (
  SELECT model_id, path, COUNT(*) AS n_elements, COUNT(*) > 1 AS collision,
         bool_or(group_dir = '' OR regexp_full_match(group_dir, '\\.+') OR file_name = '.SCO') AS unsafe,
         bool_or(regexp_matches(path || group_name || unique_name, '[^\\x00-\\x{{ff}}]')) AS not_latin1
  FROM p GROUP BY model_id, path)
WHERE collision OR unsafe OR not_latin1
"""
