SELECT * FROM cleaned_rows WHERE source = 'labelled'
