-- Every stored ratings row.
SELECT count(*) AS n FROM ratings
