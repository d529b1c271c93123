SELECT * FROM family
