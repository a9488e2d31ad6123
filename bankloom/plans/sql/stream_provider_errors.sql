SELECT date_trunc('hour', replied_at) AS window_start, kind, count(*) AS n_replies,
       count(*) FILTER (error_code = 'RATE_LIMIT_EXCEEDED') AS n_rate_limited,
       count(*) FILTER (error_code = 'PRODUCT_NOT_READY') AS n_not_ready,
       count(error_code) - n_rate_limited - n_not_ready AS n_failed,
       max(attempt) AS max_attempt
FROM (SELECT DISTINCT ON (token_id, kind, run_at, page_offset, attempt) * FROM provider_replies)
GROUP BY window_start, kind
