WITH @movie_line_fields@
SELECT movieId, title, genres FROM latest_movie_lines
