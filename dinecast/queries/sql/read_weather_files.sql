-- The delivered weather readings.
SELECT * EXCLUDE (src_pos) FROM delivered_weather
