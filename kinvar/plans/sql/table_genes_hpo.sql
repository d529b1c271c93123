SELECT * FROM genes_hpo
