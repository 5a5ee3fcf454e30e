WITH RECURSIVE shown AS MATERIALIZED (
    SELECT DISTINCT {'start_unix': start_unix, 'line': line} AS episode, start_unix, raw_text,
           max(timestamp_unix) OVER (PARTITION BY line, start_unix) AS end_unix
    FROM {{episode_readings}}
), links AS MATERIALIZED (
    SELECT DISTINCT a.episode AS reached, b.episode AS neighbour
    FROM shown AS a JOIN shown AS b
        ON a.raw_text = b.raw_text AND a.start_unix <= b.end_unix + 600 AND b.start_unix <= a.end_unix + 600
), connected AS (
    SELECT episode, episode AS reached FROM shown
    UNION
    SELECT episode, neighbour FROM connected JOIN links USING (reached)
)
SELECT episode.line AS line, episode.start_unix AS start_unix, min(reached).line AS origin_line,
       min(reached).start_unix AS origin_start_unix, count(*) AS incident_episodes,
       count(DISTINCT reached.line)::INT AS incident_lines
FROM connected
GROUP BY 1, 2
