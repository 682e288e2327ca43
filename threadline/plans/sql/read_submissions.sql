SELECT community, title, author, id, score, url, selftext, created_at FROM submissions
