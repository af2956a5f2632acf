"""DuckDB reference queries for the ingestion jobs."""

from shelfrank.plans.steps_sql import grade

_FIELD_PATTERN = r'("(\\.|[^"\\])*"|[^",][^,]*|)'

_CSV_LINES = rf"""
WITH split AS (
    SELECT *, [nullif(CASE WHEN raw[1] = '"' THEN regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g') ELSE raw END, '')
               FOR raw IN regexp_extract_all(raw_line || ',', '(?s){_FIELD_PATTERN},', 1)] AS fields
    FROM csv_lines),
classified AS (
    SELECT *, CASE
        WHEN file_kind NOT IN ('judgments', 'attributes', 'descriptions') THEN 'unknown_kind'
        WHEN line_no = 1 THEN 'header'
        WHEN raw_line = '' THEN 'empty'
        WHEN NOT regexp_full_match(raw_line, '(?s){_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'bad_quoting'
        WHEN len(fields) <> CASE file_kind WHEN 'judgments' THEN 5 WHEN 'attributes' THEN 3 ELSE 2 END
            THEN 'bad_field_count'
        WHEN fields[1] IS NULL THEN 'missing_key'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_key'
        WHEN file_kind = 'judgments' AND NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'bad_key'
        ELSE 'accepted' END AS outcome
    FROM split),
accepted AS (FROM classified WHERE outcome = 'accepted')
"""

ACCEPTED_JUDGMENTS = f"""{_CSV_LINES}
SELECT line_id, fields[1]::BIGINT AS id, fields[2]::BIGINT AS product_uid, fields[3] AS product_title,
       fields[4] AS search_term, {grade("fields[5]")} AS grade
FROM accepted WHERE file_kind = 'judgments'
"""

ACCEPTED_ATTRIBUTES = f"""{_CSV_LINES}
SELECT line_id, fields[1]::BIGINT AS product_uid, fields[2] AS attr_name, fields[3] AS attr_value
FROM accepted WHERE file_kind = 'attributes'
"""

ACCEPTED_DESCRIPTIONS = f"""{_CSV_LINES}
SELECT line_id, fields[1]::BIGINT AS product_uid, fields[2] AS product_description
FROM accepted WHERE file_kind = 'descriptions'
"""

LINE_OUTCOMES = f"""{_CSV_LINES}
SELECT file_name, file_kind, outcome, count(*) AS n_lines, min(line_no) AS first_line_no FROM classified GROUP BY ALL
"""

_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

VALID_VECTORS = f"""
SELECT * FROM (
    SELECT line_id, try_cast(pieces[1] AS DOUBLE) AS label,
           [try_cast(split_part(piece, ':', 1) AS INT) - 1 FOR piece IN pieces[2:]] AS buckets,
           [try_cast(split_part(piece, ':', 2) AS DOUBLE) FOR piece IN pieces[2:]] AS weights
    FROM (SELECT line_id, regexp_extract_all(raw_line, '[^ ]+') AS pieces FROM vector_lines
          WHERE regexp_full_match(raw_line, ' *{_NUMBER_PATTERN}( +[0-9]+:{_NUMBER_PATTERN})* *')))
WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN [label] || weights])
  AND list_bool_and([coalesce(step[1] < step[2], false) FOR step IN list_zip([-1] || buckets, buckets || [20000])])
"""
