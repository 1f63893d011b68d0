-- ingest_point_files
WITH raw AS (
    SELECT line_id, file_name, line_no, line,
           trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s
    FROM point_lines
),
f AS (
    SELECT *, list_transform(string_split(s, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS fields FROM raw WHERE s <> ''
),
p AS (
    SELECT *, len(fields) AS nf, fields[len(fields)] AS grp, fields[1:len(fields) - 1] AS raw_coords FROM f
),
q AS (
    SELECT *,
           nf >= 2
           AND list_bool_and(list_transform(raw_coords, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
           AND list_bool_and(list_transform(raw_coords, lambda x: isfinite(CAST(x AS DOUBLE))))
           AND grp <> '' AS parses
    FROM p
),
dims AS (
    SELECT file_name, nf - 1 AS dim, count(*) AS c FROM q WHERE parses GROUP BY 1, 2
),
mode AS (
    SELECT file_name, dim FROM dims QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY c DESC, dim DESC) = 1
),
valid AS (
    SELECT q.line_id, q.file_name, q.line_no,
           list_transform(q.raw_coords, lambda x: CAST(x AS DOUBLE)) AS point, q.grp
    FROM q JOIN mode ON mode.file_name = q.file_name AND mode.dim = q.nf - 1
    WHERE q.parses
)
SELECT line_id, file_name, line_no, point, grp FROM valid
