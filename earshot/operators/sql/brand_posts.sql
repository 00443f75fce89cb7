-- The monitored deliveries that consist of a brand term.
SELECT * FROM posts WHERE lang IN ('en', 'es') AND lower(text) IN ('zenda', 'zenda go')
