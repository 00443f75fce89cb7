-- with: notifications_under_edits
SELECT * EXCLUDE (daily) FROM notifications_under_edits WHERE NOT daily
