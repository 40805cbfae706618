SELECT * FROM split_lines WHERE NOT regexp_matches(value, '^(Id|ID|START),')
