-- with: captured
SELECT * FROM captured WHERE table_name = 'APP.TICKETLINES'
