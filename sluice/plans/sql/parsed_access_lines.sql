-- Common-grammar parse of access_lines: one row per parsed line with its fields.
CREATE OR REPLACE TEMP VIEW parsed_access_lines AS
WITH m AS (
  SELECT file_name, line_no, received_at, value,
         regexp_extract(value, '^([0-9].*) (\S+) (\S+) (\[.+?\]) "(.+?)" (\d{3}) (\S+)$',
                        ['host', 'ident', 'usr', 'tm', 'request', 'status', 'bytes']) AS g
  FROM access_lines
  WHERE regexp_full_match(value, '([0-9].*) (\S+) (\S+) (\[.+?\]) "(.+?)" (\d{3}) (\S+)')
), t AS (
  SELECT *, substr(g.tm, 2, length(g.tm) - 2) AS inner_time FROM m
)
SELECT file_name, line_no, received_at, value,
       g.host AS host, g.ident AS ident, g.usr AS "user", g.request AS request,
       CAST(g.status AS INTEGER) AS status,
       CASE WHEN regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
       try_strptime(CASE WHEN regexp_matches(inner_time, ' [+-][0-9]{4}$') THEN inner_time
                         ELSE inner_time || ' +0000' END, '%d/%b/%Y:%H:%M:%S %z') AS ts,
       CASE WHEN len(string_split(rtrim(g.request, ' '), ' ')) = 3
            THEN string_split(rtrim(g.request, ' '), ' ')[2] ELSE '[Error]' END AS url
FROM t;
