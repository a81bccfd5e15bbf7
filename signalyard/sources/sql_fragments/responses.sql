-- The latest response of the endpoint $1 about each object; doc is its body if the call succeeded and that is JSON.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS doc
FROM {{raw: detail_responses}} WHERE endpoint = '$1'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetched_at DESC, response_id DESC) = 1
