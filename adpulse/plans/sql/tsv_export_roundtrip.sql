-- A lossless TSV round trip returns the table itself.
SELECT * FROM stats_facebook
