SELECT * FROM stored_approaches
