WITH readings AS {{readings}}
SELECT a.line AS line_a, b.line AS line_b, count(*) AS shared_times, sum(a.delay)::BIGINT AS a_delayed,
       sum(b.delay)::BIGINT AS b_delayed, sum(a.delay * b.delay)::BIGINT AS both_delayed,
       both_delayed / nullif(sum(greatest(a.delay, b.delay)), 0) AS jaccard,
       both_delayed * shared_times / nullif(a_delayed * b_delayed, 0) AS lift
FROM readings AS a JOIN readings AS b ON a.timestamp_unix = b.timestamp_unix AND a.line < b.line
GROUP BY 1, 2
