SELECT post_id, text, created_at, lang, received_at FROM posts WHERE lang IN ('en', 'es')
