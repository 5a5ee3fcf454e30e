WITH RECURSIVE moves AS MATERIALIZED (
    SELECT line, from_state AS state, coalesce(to_state, from_state) AS next_state, coalesce(probability, 1) AS share
    FROM (SELECT DISTINCT line, from_state FROM {{state_pairs}})
    LEFT JOIN {{status_transitions}} USING (line, from_state)
), walk AS (
    SELECT DISTINCT line, state AS from_state, 0 AS polls_ahead, state, 1::DOUBLE AS chance FROM moves
    UNION ALL
    SELECT line, from_state, polls_ahead + 1, next_state, sum(chance * share)
    FROM walk JOIN moves USING (line, state)
    WHERE polls_ahead < 40
    GROUP BY ALL
)
SELECT line, from_state, polls_ahead, coalesce(sum(chance) FILTER (state = 'DELAYS'), 0) AS delayed_probability,
       coalesce(sum(chance) FILTER (state = 'GOOD SERVICE'), 0) AS good_probability
FROM walk
WHERE polls_ahead IN (10, 20, 40)
GROUP BY ALL
