SELECT line, from_state, to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY line, from_state) AS probability
FROM {{state_pairs}}
WHERE to_state IS NOT NULL
GROUP BY line, from_state, to_state
