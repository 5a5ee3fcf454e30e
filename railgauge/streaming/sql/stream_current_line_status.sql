SELECT line, timestamp_unix AS as_of_unix, status, delay_text,
       max(CASE WHEN delay = 1 THEN timestamp_unix END) OVER (PARTITION BY line) AS last_delayed_unix
FROM {{topic_readings}}
QUALIFY timestamp_unix = max(timestamp_unix) OVER (PARTITION BY line)
