SELECT community, title, author, id, score, url, selftext FROM submissions
