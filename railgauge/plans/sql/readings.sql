-- What the board said about each named line at each feed time.
SELECT * FROM {{first_entries}} WHERE line IS NOT NULL
