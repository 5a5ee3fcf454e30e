SELECT line, timestamp_unix,
       raw_text.regexp_replace('<[^>]*>', ' ', 'g')
           .replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>')
           .replace('&quot;', '"').replace('&#39;', '''').replace('&amp;', '&')
           .regexp_replace('[ \t\r\n\x{A0}]+', ' ', 'g').regexp_replace('^ | $', '', 'g') AS plain_text
FROM {{readings}}
WHERE delay_text IS NOT NULL
