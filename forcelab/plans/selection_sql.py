"""Reference SQL (DuckDB dialect) for the selection jobs; see ``analysis_sql``."""

from __future__ import annotations

from forcelab.plans.analysis_sql import BUILD_MASTER_TABLE_SQL, _SELECTED, _story_label, _story_num

_MASTER = f"({BUILD_MASTER_TABLE_SQL})"
_KEY = "model_id, row_id, connectivity_row_id, point_i_row_id, point_j_row_id, section_row_id"

STORY_AXIS_SQL = f"""
SELECT model_id, story, story_num, story_label,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY story_num, story) AS INTEGER) AS position
FROM (SELECT model_id, story, CAST({_story_num('story')} AS BIGINT) AS story_num, {_story_label('story')} AS story_label
      FROM (SELECT DISTINCT model_id, story FROM column_forces WHERE story IS NOT NULL AND output_case IS NOT NULL))
"""

FACET_DOMAIN_SQL = """
SELECT model_id, facet, facet_value,
       CAST(row_number() OVER (PARTITION BY model_id, facet ORDER BY facet_value) AS INTEGER) AS position
FROM (SELECT DISTINCT model_id, 'story' AS facet, story AS facet_value FROM column_forces WHERE story IS NOT NULL
      UNION
      SELECT DISTINCT model_id, 'output_case', output_case FROM column_forces WHERE output_case IS NOT NULL)
"""

GROUP_DOMAIN_SQL = f"""
SELECT model_id, group_value,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY group_value) AS INTEGER) AS position
FROM (SELECT DISTINCT model_id, unnest(string_split(group_name, ', ')) AS group_value FROM {_MASTER})
"""

_ALL_FACETS = f"""
(SELECT model_id, 'group' AS facet, group_value AS facet_value, position FROM ({GROUP_DOMAIN_SQL})
 UNION ALL SELECT * FROM ({FACET_DOMAIN_SQL}))
"""

SEARCH_FACET_SQL = f"""
SELECT * FROM {_ALL_FACETS}
WHERE (facet <> 'story' OR contains(lower(facet_value), 'f'))
  AND (facet <> 'output_case' OR contains(lower(facet_value), 'uls'))
  AND (facet <> 'group' OR contains(lower(facet_value), 'core'))
"""

DEFAULT_SELECTION_SQL = f"""
SELECT * FROM {_ALL_FACETS}
WHERE position <= CASE facet WHEN 'group' THEN 1 WHEN 'story' THEN 1 ELSE 5 END
"""

_NUMERIC = ("p", "t", "v2", "m3", "v3", "m2", "length", "xi", "yi", "zi", "xj", "yj", "zj")
_TEXT = ("story", "unique_name", "group_name", "output_case", "pt_i", "pt_j", "analysis_section")

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT model_id, '{c}' AS column_name, min({c}) AS lo, max({c}) AS hi, "
    f"CASE WHEN max({c}) > min({c}) THEN (max({c}) - min({c})) / 100.0 ELSE 1.0 END AS step "
    f"FROM {_SELECTED} GROUP BY model_id" for c in _NUMERIC)

VALUE_PROFILE_SQL = f"""
SELECT model_id, column_name, column_value, first_row_id,
       CAST(row_number() OVER (PARTITION BY model_id, column_name ORDER BY first_row_id, column_value) AS INTEGER) AS position
FROM ({' UNION ALL '.join(
    f"SELECT model_id, '{c}' AS column_name, {c} AS column_value, min(row_id) AS first_row_id "
    f"FROM {_SELECTED} WHERE {c} IS NOT NULL GROUP BY model_id, {c}" for c in _TEXT)})
"""

_FILTER_COLS = f"{_KEY}, group_name, story, unique_name, output_case, p, t, v2, v3, m2, m3"

FILTER_FORCES_SQL = f"""
SELECT {_FILTER_COLS} FROM {_MASTER}
WHERE list_has_any(string_split(group_name, ', '), ['Core', 'None'])
  AND story IS NOT NULL AND output_case IN ('Dead', 'DEAD', 'ULS01')
"""

_ALL_ROWS = f"(SELECT * FROM {_MASTER} WHERE story IS NOT NULL AND output_case IS NOT NULL)"

FILTER_RANGE_SQL = f"SELECT {_KEY}, p FROM {_ALL_ROWS} WHERE p BETWEEN -5000 AND 0"

FILTER_VALUES_SQL = f"""
SELECT {_KEY}, analysis_section FROM {_ALL_ROWS} WHERE analysis_section IN ('D750', 'C600x600', 'COL')
"""

SELECTION_COUNTS_SQL = f"""
WITH m AS (SELECT * FROM {_MASTER}),
s AS (SELECT * FROM m WHERE list_has_any(string_split(group_name, ', '), ['Core'])
      AND story IS NOT NULL AND output_case IS NOT NULL)
SELECT t.model_id, t.total_rows, COALESCE(c.n, 0) AS selected_rows, COALESCE(c.e, 0) AS selected_elements,
       COALESCE(c.n, 0) = 0 AS empty
FROM (SELECT model_id, COUNT(*) AS total_rows FROM m GROUP BY model_id) t
LEFT JOIN (SELECT model_id, COUNT(*) AS n, COUNT(DISTINCT unique_name) AS e FROM s GROUP BY model_id) c USING (model_id)
"""

SEARCHED_ROWS_SQL = f"""
WITH m AS ({BUILD_MASTER_TABLE_SQL}), s AS ({SEARCH_FACET_SQL})
SELECT {_FILTER_COLS} FROM m
WHERE EXISTS (SELECT 1 FROM s WHERE s.model_id = m.model_id AND s.facet = 'story' AND s.facet_value = m.story)
  AND EXISTS (SELECT 1 FROM s WHERE s.model_id = m.model_id AND s.facet = 'output_case' AND s.facet_value = m.output_case)
  AND EXISTS (SELECT 1 FROM s WHERE s.model_id = m.model_id AND s.facet = 'group'
              AND list_contains(string_split(m.group_name, ', '), s.facet_value))
"""
