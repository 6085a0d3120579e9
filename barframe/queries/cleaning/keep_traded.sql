SELECT * FROM ${drop_incomplete} WHERE volume > 0
