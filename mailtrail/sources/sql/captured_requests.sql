-- The unsubscribe requests with their parameters as JSON text.
SELECT * REPLACE (
    to_json(path_parameters)::VARCHAR AS path_parameters,
    to_json(query_parameters)::VARCHAR AS query_parameters)
FROM unsubscribe_requests
