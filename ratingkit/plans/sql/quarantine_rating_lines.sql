WITH @rating_line_fields@
SELECT source, line_no, line FROM parsed_lines WHERE NOT valid
