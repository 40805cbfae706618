SELECT *, len([each FOR each IN checks IF each.action = 'drop' AND NOT each.ok]) > 0 AS dropped FROM rule_checks
