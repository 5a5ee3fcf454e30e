SELECT line, a + b AS rainy_readings, a AS rainy_delays, c + d AS dry_readings, c AS dry_delays,
       (a / nullif(a + b, 0)) / (nullif(c, 0) / (c + d)) AS risk_ratio,
       (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM (
    SELECT line, count(*) FILTER (rainy AND delay = 1) AS a, count(*) FILTER (rainy AND delay = 0) AS b,
           count(*) FILTER (NOT rainy AND delay = 1) AS c, count(*) FILTER (NOT rainy AND delay = 0) AS d
    FROM {{weather_readings}}
    GROUP BY ALL
)
