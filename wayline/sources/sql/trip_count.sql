SELECT count(1) AS rows
FROM IDENTIFIER(:table)
