-- Lines per log file parsed by the common grammar, by the zoned grammar, and by neither.
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '([0-9].*) (\S+) (\S+) (\[.+?\]) "(.+?)" (\d{3}) (\S+)')) AS common_ok,
       count(*) FILTER (WHERE regexp_full_match(value, '([0-9].*) (\S+) (\S+) \[(.*?)((\s).*\]) "(.+?)" (\d{3}) (\S+)')) AS zoned_ok,
       count(*) FILTER (WHERE NOT regexp_full_match(value, '([0-9].*) (\S+) (\S+) (\[.+?\]) "(.+?)" (\d{3}) (\S+)')
                          AND NOT regexp_full_match(value, '([0-9].*) (\S+) (\S+) \[(.*?)((\s).*\]) "(.+?)" (\d{3}) (\S+)')) AS rejected
FROM access_lines GROUP BY file_name
