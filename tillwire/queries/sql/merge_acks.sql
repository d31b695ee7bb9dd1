-- with: booked_entries
SELECT * FROM booked_entries
