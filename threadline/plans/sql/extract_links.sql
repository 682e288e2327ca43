SELECT community, id, CASE WHEN len(list_filter(regexp_extract_all(selftext, '\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)', 1), lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(regexp_extract_all(selftext, '\[(?:[^\n]*?\]\((https?://[^\t-\r\x1c-\x20\x85\p{Z}]+?)\)|[^\n]*)', 1), lambda x: x IS NOT NULL AND x <> '') END AS inner_urls FROM submissions
