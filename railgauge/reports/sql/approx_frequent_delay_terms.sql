SELECT line, term, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY line))::BIGINT AS line_total
FROM {{delay_terms}}
GROUP BY line, term
QUALIFY 100 * occurrences >= line_total
