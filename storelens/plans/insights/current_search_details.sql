-- The current search detail rows with their canonical pages.
-- uses: dated_search, page_addresses
SELECT s.*, canonical_url
FROM dated_search s JOIN page_addresses ON address IS NOT DISTINCT FROM page_url
WHERE record_type = 'detail' AND is_current
