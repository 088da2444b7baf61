SELECT * FROM conformed_lines
