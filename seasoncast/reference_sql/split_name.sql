-- Distinct spin-table names split at commas into trimmed last and first parts.
SELECT name,
       regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS last,
       regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS first
FROM (SELECT DISTINCT last_name_first_name AS name, string_split(last_name_first_name, ',') AS parts FROM active_spin)
