"""Jobs: each reads the tables of a data folder and returns one result table."""
