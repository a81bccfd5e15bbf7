SELECT time_generated, computer, f[1] AS query_tracking_id, f[2] AS gateway_id, f[3] AS data_source, f[4] AS query_type,
    f[5] AS query_text_base64,
    CASE WHEN regexp_full_match(f[5], '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
        THEN try(decode(from_base64(f[5]))) END AS query_text,
    {{time: f[6]}} AS start_time, 'query_start' AS log_type
FROM {{report: QueryStartReport}}
