-- A stream ends with the same features as a full build.
SELECT * FROM build_daily_features
