SELECT * FROM company
