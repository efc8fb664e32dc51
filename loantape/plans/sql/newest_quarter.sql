-- The latest quarter that has an index file.
SELECT max(source_file[1:6]) FROM index_lines WHERE ends_with(source_file, 'form.idx')
