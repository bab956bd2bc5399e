-- uses: clean_patents
SELECT * FROM clean_patents
