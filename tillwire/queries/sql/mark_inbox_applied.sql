-- with: marked_entries
SELECT * FROM marked_entries
