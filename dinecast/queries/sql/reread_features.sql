-- An export changes none of the features.
SELECT * FROM build_daily_features
