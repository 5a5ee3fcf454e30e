SELECT cause, facts, facts / nullif(sum(facts) OVER (), 0) AS cause_share
FROM (
    SELECT count(*) FILTER (signal_problem = 1) AS signal_problem, count(*) FILTER (nypd_related = 1) AS nypd_related,
           count(*) FILTER (sick_passenger = 1) AS sick_passenger
    FROM {{first_entries}}
) UNPIVOT (facts FOR cause IN (signal_problem, nypd_related, sick_passenger))
