SELECT DISTINCT call_id, called_at, CASE WHEN json_valid(response) THEN response::JSON END AS reply FROM api_calls
