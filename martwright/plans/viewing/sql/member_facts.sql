-- The fact once for each row's known sport, and once for its known country.
-- Uses: named_facts
FROM named_facts UNPIVOT (member FOR kind IN (sport_name, country_name))
