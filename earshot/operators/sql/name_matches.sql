-- Every delivery with each product of the unedited catalogue that it names.
-- with: historic_name_matches
SELECT * FROM historic_name_matches JOIN products USING (name)
