SELECT * FROM genos
