-- uses: judged_responses
WITH measured AS (
    SELECT *, if(verdict = 'http_failure', coalesce(body, ''), NULL) AS text,
           len(list_filter(range(1, least(length(text), 200) + 1), lambda n: strlen(left(text, n)) <= 200)) AS fitting
    FROM judged_responses
)
SELECT response_id, store_id, http_status, verdict, http_status >= 500 AS retryable,
       'http_status=' || http_status || '; body=' || left(text, fitting)
           || if(strlen(left(text, fitting)) < least(strlen(text), 200), chr(65533), '') AS error_text
FROM measured
