SELECT (row_number() OVER (ORDER BY unexplained_texts - explained_texts DESC, term))::INT AS place, *
FROM (
    SELECT term, count(DISTINCT raw_text) FILTER (NOT explained) AS unexplained_texts,
           count(DISTINCT raw_text) FILTER (explained) AS explained_texts
    FROM {{delay_terms}}
    GROUP BY ALL
)
WHERE unexplained_texts > 0
QUALIFY place <= 50
