-- The IANA time zone names, without the abbreviations that only ICU knows.
SELECT name FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND (length(name) <> 3
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET'))
