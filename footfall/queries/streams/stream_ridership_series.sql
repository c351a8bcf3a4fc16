-- builds on: ridership_series
SELECT * FROM ridership_series
