-- Distinct symbols, trimmed of spaces, tabs, CR and LF, blanks dropped.
SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS ticker FROM symbol_lines
WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
