-- uses: window_ends
SELECT store_id, current_end - 6 AS current_start, current_end,
       current_end - 13 AS previous_start, current_end - 7 AS previous_end
FROM window_ends
QUALIFY current_end = max(current_end) OVER (PARTITION BY store_id)
