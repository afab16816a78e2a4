-- The labelled rows of the newest day.
-- uses: labelled_models
SELECT * FROM labelled_models WHERE is_newest
