WITH @movie_line_fields@
SELECT source, line_no, line FROM parsed_movie_lines WHERE NOT valid
