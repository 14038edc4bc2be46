-- Nicknames with each look-alike character replaced.
WITH substitutions AS (
    SELECT entry_key, max(entry_value) AS plain
    FROM lookup_entry
    WHERE dict_name IN ('keyword', 'lettnum')
    GROUP BY entry_key
), characters AS (
    SELECT uid, newnick, unnest(generate_series(1, length(newnick))) AS place
    FROM (SELECT DISTINCT uid, newnick FROM nick_history WHERE uid IS NOT NULL AND dt >= '20210601')
    WHERE length(newnick) >= 2
), nicknames AS (
    SELECT uid, newnick, list(coalesce(plain, newnick[place]) ORDER BY place) AS tokens,
           string_agg(coalesce(plain, newnick[place]), '' ORDER BY place) AS normal_nick
    FROM characters LEFT JOIN substitutions ON entry_key = newnick[place]
    GROUP BY uid, newnick
)
SELECT * FROM nicknames
