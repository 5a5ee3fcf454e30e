WITH RECURSIVE episodes AS MATERIALIZED {{delay_episodes}}, votes AS MATERIALIZED (
    SELECT b.line AS follower, a.line AS leader, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY b.line) AS share
    FROM episodes AS a JOIN episodes AS b
        ON a.line != b.line AND b.start_unix BETWEEN a.start_unix + 1 AND a.start_unix + 600
    GROUP BY 1, 2
), walk AS (
    -- The mass that is still walking so many steps after a jump.
    SELECT DISTINCT line, 0 AS steps, 1::DOUBLE AS mass FROM episodes
    UNION ALL
    SELECT leader, steps + 1, sum(0.85 * mass * share) FROM walk JOIN votes ON follower = line
    WHERE steps < 200 GROUP BY ALL
)
SELECT line, (SELECT coalesce(sum(weight), 0)::BIGINT FROM votes WHERE leader = line) AS led,
       (SELECT coalesce(sum(weight), 0)::BIGINT FROM votes WHERE follower = line) AS followed,
       sum(mass) / sum(sum(mass)) OVER () AS score
FROM walk
GROUP BY line
