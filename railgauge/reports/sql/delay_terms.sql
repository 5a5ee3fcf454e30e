-- Every occurrence of a term in a delayed reading.
SELECT * REPLACE (lower(term) AS term)
FROM (
    SELECT line, raw_text, signal_problem + nypd_related + sick_passenger > 0 AS explained,
           unnest(raw_text.regexp_replace('<[^>]*>', ' ', 'g').regexp_replace('&[A-Za-z0-9#]+;', ' ', 'g')
               .regexp_extract_all('[A-Za-z]{3,}')) AS term
    FROM {{readings}}
    WHERE delay = 1
)
