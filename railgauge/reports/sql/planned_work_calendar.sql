WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY timestamp_unix) AS reading_no,
           regexp_extract_all(raw_text, '(?s)<li>(.*?)</li>', 1) AS items
    FROM {{readings}}
), shown AS (
    SELECT DISTINCT line, timestamp_unix, reading_no,
           trim(regexp_replace(regexp_replace(item, '<[^>]*>', ' ', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS work_text
    FROM (SELECT *, unnest(if(len(items) > 0, items, [raw_text])) AS item FROM numbered WHERE status = 'PLANNED WORK')
    WHERE work_text != ''
), marked AS (
    SELECT *, coalesce(reading_no - lag(reading_no) OVER work > 1 OR timestamp_unix - lag(timestamp_unix) OVER work > 600,
                       true) AS begins
    FROM shown WINDOW work AS (PARTITION BY line, work_text ORDER BY reading_no)
)
SELECT line, work_text, min(timestamp_unix) AS start_unix, max(timestamp_unix) AS end_unix, count(*) AS readings
FROM (SELECT *, count_if(begins) OVER (PARTITION BY line, work_text ORDER BY reading_no) AS run FROM marked)
GROUP BY line, work_text, run
