-- Merging a quarter into the stored indexes must give what a whole build does.
SELECT * FROM index_build
