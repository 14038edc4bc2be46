-- Each line's status and, if it is well formed, its numbers.
SELECT line_no,
       CASE WHEN len(fields) NOT IN (2, 3) THEN 'field_count'
            WHEN regexp_full_match(line_text, ' *[0-9]{1,18} *, *[0-9]{1,18} *(, *[0-9]{1,9} *)?') THEN 'ok'
            ELSE 'bad_number' END AS status,
       if(status = 'ok', fields[1], NULL)::BIGINT AS src,
       if(status = 'ok', fields[2], NULL)::BIGINT AS dst,
       if(status = 'ok', coalesce(fields[3], '1'), NULL)::BIGINT AS weight
FROM (SELECT *, string_split(line_text, ',') AS fields FROM edge_line)
