WITH notices AS (
    SELECT delay_text, count(*) AS readings,
           regexp_extract_all(regexp_replace(delay_text, '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g'), '[\pL\p{Nd}]+') AS terms
    FROM {{readings}} WHERE delay_text != '' GROUP BY delay_text
), postings AS (
    SELECT delay_text, readings, length, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT *, len(terms) AS length, lower(unnest(terms)) AS term FROM notices)
    GROUP BY delay_text, readings, length, term
), searches AS (
    SELECT search_text, unnest(string_split(lower(search_text), ' ')) AS term
    FROM (SELECT unnest(['signal relay fault', 'sick rider', 'NYPD officers', 'rain water tunnel']) AS search_text)
)
SELECT search_text, delay_text, readings,
       sum(ln(1 + (total - holders + 0.5::DOUBLE) / (holders + 0.5::DOUBLE))
           * 2.2 * occurrences / (occurrences + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
FROM searches JOIN postings USING (term), (SELECT count(*) AS total, avg(len(terms)) AS mean_length FROM notices)
GROUP BY ALL
