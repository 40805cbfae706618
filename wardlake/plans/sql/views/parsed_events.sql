SELECT *, CASE WHEN json_valid(details) THEN details::JSON END AS document FROM flow_events
