-- uses: marked_events
SELECT * FROM marked_events WHERE is_complete AND role IS NOT NULL
