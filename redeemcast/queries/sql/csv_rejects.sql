SELECT file_name, line_no, layout, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
