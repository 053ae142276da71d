SELECT * FROM ps
