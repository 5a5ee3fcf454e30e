WITH polls AS (
    SELECT route, timestamp_unix, list_distinct([entity.alert.text FOR entity IN messages]) AS texts
    FROM {{route_polls}}
), spaced AS (
    SELECT *, CASE WHEN timestamp_unix - lag(timestamp_unix) OVER w <= 600 THEN lag(texts) OVER w END AS earlier_texts,
           lead(timestamp_unix) OVER w AS next_unix
    FROM polls
    WINDOW w AS (PARTITION BY route ORDER BY timestamp_unix)
), shown AS (
    SELECT *, max(CASE WHEN NOT coalesce(alert_text IN earlier_texts, false) THEN timestamp_unix END)
                  OVER (PARTITION BY route, alert_text ORDER BY timestamp_unix) AS start_unix
    FROM (SELECT *, unnest(texts) AS alert_text FROM spaced)
)
SELECT route, alert_text, start_unix, max(timestamp_unix) AS end_unix, count(*) AS polls,
       CASE WHEN max(next_unix) - end_unix BETWEEN 1 AND 600 THEN max(next_unix) END AS cleared_unix
FROM shown
GROUP BY route, alert_text, start_unix
